"""Visit reports: conversion, abandonment, completion time and respondent identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.functions.labels import duration_label
from formlake.operators import conversion, respondents, sketches
from formlake.sources.folder import TableFolder


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("responses")


def _compute_tracked_daily_conversion(source: TableFolder) -> DataFrame:
    return conversion.daily(
        conversion.filter_tracked_forms(
            source.read("responses"), source.read("tracked_fields")
        )
    )


def daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return landings, submissions, conversion rate, abandonment and completion time per form and day."""
    source = TableFolder(spark, folder)
    return conversion.with_title(
        conversion.daily(source.read("responses")), source.read("forms")
    )


def weekly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly submissions, abandonment and completion time for each tracked form."""
    return conversion.weekly(
        _compute_tracked_daily_conversion(TableFolder(spark, folder))
    )


def weekly_true_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly conversion for all forms, including abandonment on days with no submissions."""
    return conversion.weekly(conversion.daily(_responses(spark, folder), exact=True))


def form_conversion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tracked form's conversion rate and average completion time, with chart labels."""
    source = TableFolder(spark, folder)
    return conversion.form_summary(
        _compute_tracked_daily_conversion(source), source.read("forms")
    )


def completion_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, median and standard deviation of each form's daily completion time."""
    return conversion.completion_time_stats(conversion.daily(_responses(spark, folder)))


def completion_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format each tracked form's daily completion time statistics as minutes and seconds."""
    stats_df = conversion.completion_time_stats(
        _compute_tracked_daily_conversion(TableFolder(spark, folder))
    )
    labels = [
        duration_label(F.col(f"{stat}_time")).alias(f"{stat}_label")
        for stat in ("mean", "median", "std")
    ]
    return stats_df.select("form", *labels)


def conversion_by_referer(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversion and completion time per form and referer host."""
    return conversion.by_referer(_responses(spark, folder))


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize landings by form and IP address so that retries aren't counted as abandonment."""
    return conversion.visit_sessions(_responses(spark, folder))


def responses_in_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all responses by landing time and by submission time."""
    return conversion.number_responses_by_time(_responses(spark, folder))


def repeated_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate submissions (same form, IP address and answers), which inflate scores."""
    source = TableFolder(spark, folder)
    return respondents.find_repeated_submissions(
        source.read("responses"), source.read("answers")
    )


def respondent_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link responses across forms by user id or email address to support erasure requests."""
    tables = TableFolder(spark, folder).tables()
    return respondents.group_respondents(
        tables.responses, tables.answers, tables.form_items
    )


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct visitor IP addresses per form, per workspace and for the whole account."""
    source = TableFolder(spark, folder)
    return sketches.estimate_distinct_visitors(
        source.read("responses"), source.read("forms")
    )


def approx_completion_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of each form's completion time."""
    return sketches.estimate_completion_quantiles(_responses(spark, folder))
