"""NPS breakdowns: segments, bucket transitions of returning respondents and score correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions.scores import (
    bucket,
    count_buckets,
    net_promoter_score,
    sum_buckets,
)
from formlake.functions.times import time_slot
from formlake.operators.answers import hidden_values, explode_selected_options, user_ids
from formlake.operators.nps import (
    QUESTION_KEYS,
    get_questions,
    get_submitted_numeric_answers,
)
from formlake.operators.ordering import with_lag
from formlake.operators.relational import first_per_key
from formlake.schemas import Tables

_CORRELATION_EPSILON = 1e-9


def compute_nps_by_segment(tables: Tables, segments: DataFrame) -> DataFrame:
    """Compute each question's NPS within each segment.

    ``segments`` has a ``response`` column; its other columns identify a segment of that response. An
    answer counts once in every segment of its response. Answers are pre-aggregated and segments are
    deduplicated before the join to avoid fan-out from duplicates.
    """
    segment_columns = [column for column in segments.columns if column != "response"]
    return (
        get_submitted_numeric_answers(tables)
        .groupBy("response", *QUESTION_KEYS)
        .agg(*count_buckets())
        .join(segments.distinct(), "response")
        .groupBy(*QUESTION_KEYS, *segment_columns)
        .agg(*sum_buckets())
        .join(get_questions(tables), QUESTION_KEYS, "left_semi")
        .withColumn("nps", net_promoter_score())
    )


def compute_nps_by_hidden_value(tables: Tables) -> DataFrame:
    """Compute NPS segmented by the response's hidden values, such as source or plan."""
    return compute_nps_by_segment(
        tables, hidden_values(tables.answers, tables.form_items)
    )


def compute_nps_by_choice(tables: Tables) -> DataFrame:
    """Compute NPS segmented by the options selected in the choice questions of the same response."""
    selected_options = explode_selected_options(tables.answers).filter(
        F.col("option_id").isNotNull()
    )
    return compute_nps_by_segment(
        tables,
        selected_options.selectExpr("response", "field AS choice_field", "option_id"),
    )


def _deduplicate_answers(numeric_answers: DataFrame) -> DataFrame:
    """Keep the first answer per response and question, since a question can be answered twice."""
    return first_per_key(
        numeric_answers, ["response", *QUESTION_KEYS], ["sequence", "answer_id"]
    )


def count_bucket_transitions(tables: Tables) -> DataFrame:
    """Count the bucket transitions of returning respondents on the same question.

    Respondents are identified by user id. A placeholder id can be a hot key shared by many
    responses, so the lag is computed in hourly slots.
    """
    respondents = (
        user_ids(tables.answers, tables.form_items)
        .groupBy("response")
        .agg(F.min("user_id").alias("respondent"))
    )
    bucketed = get_submitted_numeric_answers(tables).withColumn(
        "to_bucket", bucket(F.col("score"))
    )
    answers = _deduplicate_answers(
        bucketed.filter(F.col("to_bucket").isNotNull()).drop("answered", "score")
    )
    transitions = with_lag(
        answers.join(respondents, "response"),
        keys=[*QUESTION_KEYS, "respondent"],
        slot=time_slot(F.col("submitted"), 60),
        order=["submitted", "response"],
        value="to_bucket",
        name="from_bucket",
    )
    return (
        transitions.filter(F.col("from_bucket").isNotNull())
        .groupBy(*QUESTION_KEYS, "from_bucket", "to_bucket")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("respondent").alias("respondents"),
        )
        .join(get_questions(tables), QUESTION_KEYS, "left_semi")
    )


def compute_score_correlations(tables: Tables) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric questions answered in the same response.

    A response contributes at most one score per question, so its array is bounded by the length of
    the form. Pairs are generated within that row and partially aggregated, so no pair is shuffled.
    The correlation is null if either question has only one distinct value.
    """
    numeric_answers = get_submitted_numeric_answers(tables).filter(
        F.col("score").isNotNull()
    )
    response_scores = (
        _deduplicate_answers(numeric_answers.drop("answered", "submitted"))
        .join(get_questions(tables), QUESTION_KEYS, "left_semi")
        .groupBy("response", "form_id")
        .agg(F.sort_array(F.collect_list(F.struct("field_id", "score"))).alias("sheet"))
    )
    remaining_scores = F.slice("sheet", F.col("place") + 2, F.size("sheet"))
    pairs = response_scores.select(
        "form_id", "sheet", F.posexplode("sheet").alias("place", "a")
    ).select("form_id", "a", F.explode(remaining_scores).alias("b"))
    score_a = F.col("a.score")
    score_b = F.col("b.score")
    both_vary = (F.min(score_a) < F.max(score_a)) & (F.min(score_b) < F.max(score_b))
    pearson = F.try_divide(
        F.covar_pop(score_a, score_b), F.stddev_pop(score_a) * F.stddev_pop(score_b)
    )
    correlation = F.when(F.abs(pearson) <= _CORRELATION_EPSILON, 0.0).otherwise(pearson)
    return pairs.groupBy(
        "form_id",
        F.col("a.field_id").alias("field_a"),
        F.col("b.field_id").alias("field_b"),
    ).agg(
        F.count("*").alias("pairs"), F.when(both_vary, correlation).alias("correlation")
    )
