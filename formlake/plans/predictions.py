"""Machine learning jobs that train on warehouse data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import comments, models
from formlake.sources.folder import TableFolder

TRAIN_BEFORE = datetime(2024, 3, 1)


def predict_submission(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict submission probability for visits after the training cutoff, using features known at landing time."""
    return models.predict_submission(
        TableFolder(spark, folder).read("responses"), train_before
    )


def predict_detractor_comments(
    spark: SparkSession, folder: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict detractor probability to triage comments that are unscored or fall after the training cutoff."""
    return models.predict_detractors(
        comments.comments(TableFolder(spark, folder).tables()), train_before
    )


def comment_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract recurring topics from free-text answers, with each topic's keywords, size and NPS."""
    return comments.themes(
        comments.comments(
            TableFolder(spark, folder).tables(), ("long_text", "short_text")
        )
    )
