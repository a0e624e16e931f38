"""Models that predict form submission and classify detractor comments.

Both use a time-based split, training on earlier data and scoring later data, so their predictions
can be evaluated against the ``actual`` column in the output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.scores import MIN_PASSIVE_SCORE
from formlake.functions.times import time_literal
from formlake.functions.values import url_host, words
from formlake.operators.relational import look_up
from formlake.scratch import Scratch

# Prior standard deviation, in log-odds, of each feature weight and per-form intercept.
_PRIOR_STDDEV = 0.5
_MAX_ITERATIONS = 30


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic_regression(
    train_df: DataFrame, num_features: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression of ``actual`` on ``traits``, a string array hashed into ``num_features`` buckets.

    Returns a function that adds ``log_odds`` to a DataFrame with ``traits``. Identical examples are first
    aggregated into weighted rows and materialised, so training iterations don't rescan the source table.
    """
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features, binary=True
    )
    with Scratch(train_df.sparkSession, "training") as scratch:
        weighted_df = scratch.keep(
            train_df.groupBy(
                "traits", F.col("actual").cast("int").alias("label")
            ).count()
        )
        label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
        total = sum(label_counts.values())
        positives = label_counts.get(1, 0)
        if positives in (0, total):
            base_log_odds = math.log((positives + 1) / (total - positives + 1))
            return lambda df: df.withColumn("log_odds", F.lit(base_log_odds))
        model = LogisticRegression(
            weightCol="count",
            regParam=1 / (total * _PRIOR_STDDEV**2),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
            probabilityCol="",
            predictionCol="",
        ).fit(hasher.transform(weighted_df))
    # Clear the training summary: it would pull the session into every task closure, and Spark 4.1
    # can't serialise a session once an Observation has been used in it.
    model._java_obj.setSummary(scratch.spark._jvm.scala.Option.empty())

    def predict(df: DataFrame) -> DataFrame:
        log_odds = vector_to_array(F.col("rawPrediction"))[1]
        return model.transform(hasher.transform(df)).select(
            *df.columns, log_odds.alias("log_odds")
        )

    return predict


def predict_submission(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict submission probability for visits that landed at or after ``cutoff``, from features known at landing.

    The regression uses user agent, referrer host and hour. Form id has too high a cardinality to be a feature,
    so each form gets an intercept estimated from its visits' residuals, shrunk towards 0 for small samples.
    """
    agent_tokens = F.transform(
        words(F.coalesce("agent", F.lit(""))),
        lambda word: F.concat(F.lit("agent:"), word),
    )
    site = F.concat(F.lit("site:"), url_host(F.col("referer")))
    hour = F.concat(F.lit("hour:"), F.hour("landed"))
    visits = responses.withColumns(
        {
            "traits": F.concat(agent_tokens, F.array(site, hour)),
            "actual": F.col("submitted").isNotNull(),
        }
    )
    train_df = visits.filter(F.col("landed") < time_literal(cutoff))
    test_df = visits.filter(F.col("landed") >= time_literal(cutoff))

    predict = fit_logistic_regression(train_df, 2**14)
    probability = _sigmoid(F.col("log_odds"))
    residual_sum = F.sum(F.col("actual").cast("int") - probability)
    posterior_precision = F.sum(probability * (1 - probability)) + 1 / _PRIOR_STDDEV**2
    form_intercepts = (
        predict(train_df)
        .groupBy("form")
        .agg((residual_sum / posterior_precision).alias("shift"))
    )
    log_odds = F.col("log_odds") + F.coalesce("shift", F.lit(0.0))
    return look_up(predict(test_df), form_intercepts, ["form"], "left").select(
        "id", "form", "actual", _sigmoid(log_odds).alias("probability")
    )


def predict_detractors(comments: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that a comment is from a detractor, using only unigram and bigram features.

    Trains on comments that have a score and were submitted before ``cutoff``, and returns predictions
    for all others. Bigrams distinguish ``not good`` from ``good``.
    """
    tokens = F.col("words")
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.size(tokens)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    features_df = comments.withColumn("words", words(F.col("text"))).withColumns(
        {
            "traits": F.concat(tokens, F.array_compact(bigrams)),
            "actual": F.col("score") < MIN_PASSIVE_SCORE,
        }
    )
    is_train = F.col("actual").isNotNull() & (F.col("submitted") < time_literal(cutoff))
    predict = fit_logistic_regression(features_df.filter(is_train), 2**16)
    return predict(features_df.filter(~is_train)).select(
        "id", "actual", _sigmoid(F.col("log_odds")).alias("probability")
    )
