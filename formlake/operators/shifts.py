"""Detect statistically significant NPS shifts across all questions and months of an account."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.scores import RECOMMENDATION_TYPES, count_buckets
from formlake.operators.nps import (
    QUESTION_KEYS,
    get_questions,
    get_submitted_numeric_answers,
)
from formlake.operators.ordering import assign_range_partitions
from formlake.schemas import Tables
from formlake.scratch import Scratch

# The normal approximation is unreliable for probabilities below this threshold.
_EPSILON = 1e-9


def detect_nps_shifts(tables: Tables, false_discovery_rate: float = 0.05) -> DataFrame:
    """Test the monthly NPS of each 0 to 10 question against all its earlier months combined.

    Promoters score 1, detractors -1 and other answers 0, so the mean score is the NPS. ``p_value`` comes from a
    two-sided z-test with pooled variance; it is null for the first month, or if all answers have the same score.
    Thousands of tests yield some small p-values by chance, so a month is flagged as ``shifted`` only if its
    ``q_value``, adjusted for multiple comparisons across all tests, is below ``false_discovery_rate``.
    """
    month = F.trunc(F.col("submitted").cast("date"), "month").alias("month")
    monthly_counts = (
        get_submitted_numeric_answers(tables)
        .filter("answered")
        .groupBy(*QUESTION_KEYS, month)
        .agg(*count_buckets())
        .join(
            get_questions(tables).filter(F.col("type").isin(*RECOMMENDATION_TYPES)),
            QUESTION_KEYS,
            "left_semi",
        )
    )
    total = F.col("total")
    net_score = F.col("promoters") - F.col("detractors")
    window = Window.partitionBy(*QUESTION_KEYS).orderBy("month")
    cum_total, cum_score, cum_squares = (
        F.sum(value).over(window)
        for value in (total, net_score, F.expr("promoters + detractors"))
    )
    variance = cum_squares / cum_total - (cum_score / cum_total) ** 2
    monthly_stats = monthly_counts.select(
        *QUESTION_KEYS,
        "month",
        total,
        (net_score / total).alias("nps"),
        (cum_total - total).alias("total_before"),
        F.try_divide(cum_score - net_score, cum_total - total).alias("nps_before"),
        F.sqrt(
            variance * (1 / total + F.try_divide(F.lit(1), cum_total - total))
        ).alias("error"),
    )
    z = F.try_divide(F.col("nps") - F.col("nps_before"), "error")
    tests = Scratch(monthly_counts.sparkSession, "shifts").keep(
        monthly_stats.withColumn("p_value", two_sided_p_value(z)).drop("error")
    )

    thresholded = {
        name: F.when(F.col(name) < _EPSILON, 0.0).otherwise(F.col(name))
        for name in ("p_value", "q_value")
    }
    is_significant = F.coalesce(F.col("q_value") < false_discovery_rate, F.lit(False))
    return with_q_values(tests).withColumns(thresholded | {"shifted": is_significant})


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution, or null if ``z`` is null."""
    # Spark has no built-in error function, but bundles Commons Math, which does.
    erfc = F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc")
    return F.when(
        z.isNotNull(), F.reflect(*erfc, F.abs(z) / math.sqrt(2)).cast("double")
    )


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value`` of each ``p_value``. Nulls are ignored, and ties get the same q-value.

    This needs the rank of each p-value and a running minimum in descending order. Both are computed within range
    partitions of the distinct values and then combined across partitions, so no single task sorts all tests.
    """
    p_value_counts = (
        tests.dropna(subset="p_value")
        .groupBy("p_value")
        .agg(F.count("*").alias("ties"))
    )
    partitioned = assign_range_partitions(p_value_counts, ["p_value"], "range")

    def with_running_aggregate(
        df: DataFrame, column: str, agg_func: Callable, sort_order: Callable
    ) -> DataFrame:
        """Add the running aggregate of ``column`` per range (``within``) and that of all prior ranges (``passed``)."""
        prior_window = Window.orderBy(sort_order("range")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prior_aggregates = df.groupBy("range").agg(
            agg_func(agg_func(column)).over(prior_window).alias("passed")
        )
        running_aggregate = agg_func(column).over(
            Window.partitionBy("range").orderBy(sort_order("p_value"))
        )
        # Safe to broadcast: there is only one range per shuffle partition.
        return df.withColumn("within", running_aggregate).join(
            F.broadcast(prior_aggregates), "range"
        )

    rank = F.col("within") + F.coalesce("passed", F.lit(0))
    test_count = partitioned.agg(F.sum("ties")).scalar()
    bound = (F.col("p_value") * test_count / rank).alias("bound")
    bounds = with_running_aggregate(partitioned, "ties", F.sum, F.asc).select(
        "range", "p_value", bound
    )
    q_values = with_running_aggregate(bounds, "bound", F.min, F.desc).select(
        "p_value", F.least("within", "passed").alias("q_value")
    )
    return tests.join(q_values, "p_value", "left").select(*tests.columns, "q_value")
