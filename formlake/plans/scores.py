"""Net Promoter Score (NPS) reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import nps, nps_breakdowns, shifts
from formlake.schemas import Tables
from formlake.sources.folder import TableFolder


def scored_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every answer that contributes to a score, with its value and bucket, for auditing reported metrics."""
    return nps.get_scored_answers(TableFolder(spark, folder).tables())


def nps_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current NPS, bucket counts, mean and standard deviation for each numeric question."""
    return nps.compute_summary(TableFolder(spark, folder).tables())


def nps_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per numeric answer with its question's daily and cumulative NPS."""
    return nps.compute_daily(TableFolder(spark, folder).tables())


def _read_question_tables(
    spark: SparkSession, folder: str, form_id: str | None, field_name: str | None
) -> Tables:
    source = TableFolder(spark, folder)
    if form_id is None and field_name is None:
        return nps.filter_to_tracked_fields(
            source.tables(), source.read("tracked_fields")
        )
    if form_id is None or field_name is None:
        raise ValueError("Name a question by both form_id and field_name")
    return nps.filter_to_question(source.tables(), form_id, field_name)


def tracked_nps_summary(
    spark: SparkSession,
    folder: str,
    form_id: str | None = None,
    field_name: str | None = None,
) -> DataFrame:
    """Return the current NPS for the given question, or all tracked questions by default."""
    return nps.compute_summary(
        _read_question_tables(spark, folder, form_id, field_name)
    )


def tracked_nps_evolution(
    spark: SparkSession,
    folder: str,
    form_id: str | None = None,
    field_name: str | None = None,
) -> DataFrame:
    """Return the cumulative answer count and NPS (%) for the given question, or all tracked questions by default."""
    return nps.compute_evolution(
        _read_question_tables(spark, folder, form_id, field_name)
    )


def nps_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, trailing 28-day and cumulative NPS per question and calendar day, filling in missing dates."""
    return nps.compute_calendar(TableFolder(spark, folder).tables())


def nps_workspace_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly NPS for 0-10 scale questions at the form, workspace and account levels."""
    return nps.compute_monthly_rollup(TableFolder(spark, folder).tables())


def nps_by_hidden_value(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each question's NPS by the response's hidden field values, such as source or plan."""
    return nps_breakdowns.compute_nps_by_hidden_value(
        TableFolder(spark, folder).tables()
    )


def nps_by_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each question's NPS by the options selected for other questions in the same response."""
    return nps_breakdowns.compute_nps_by_choice(TableFolder(spark, folder).tables())


def nps_bucket_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count returning respondents' transitions between the detractor, passive and promoter buckets."""
    return nps_breakdowns.count_bucket_transitions(TableFolder(spark, folder).tables())


def score_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between each form's numeric questions to identify score drivers."""
    return nps_breakdowns.compute_score_correlations(
        TableFolder(spark, folder).tables()
    )


def nps_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect statistically significant monthly NPS shifts, correcting for multiple testing across all questions."""
    return shifts.detect_nps_shifts(TableFolder(spark, folder).tables())
