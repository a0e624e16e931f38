"""Data quality checks on the stored and staged tables, and sync freshness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formlake.operators import cursors, flatten, payloads, quality
from formlake.operators.relational import union_all
from formlake.schemas import ANSWERS, RESPONSES
from formlake.sources.folder import TableFolder


def sync_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each form's sync cursors and their lag behind the global cursors."""
    source = TableFolder(spark, folder)
    return cursors.form_cursors(source.read("forms"), source.read("responses"))


def late_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving responses that an incremental sync misses, flagging those per-form cursors would catch."""
    source = TableFolder(spark, folder)
    items = payloads.response_items(source.read("response_pages"))
    return cursors.find_late_responses(items, source.read("responses"))


def sync_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the delay between submissions and the next sync run, to detect outages."""
    source = TableFolder(spark, folder)
    return cursors.sync_delay(source.read("responses"), source.read("sync_log"))


def reconcile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the warehouse with a fresh extract, counting rows that match, differ or exist on one side only."""
    source = TableFolder(spark, folder)
    return quality.reconcile_tables(flatten.extract(source.replies()), source.tables())


def reconcile_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged (left) and stored (right) answers by content, ignoring their ids."""
    source = TableFolder(spark, folder)
    content_columns = [column for column in ANSWERS.columns if column != "id"]
    reconciled = quality.reconcile_rows(
        source.read("staged_answers"), source.read("answers"), content_columns
    )
    return reconciled.withColumnsRenamed(
        {"left_rows": "staged_rows", "right_rows": "stored_rows"}
    )


def missing_answer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged answers whose id is missing from the stored table."""
    source = TableFolder(spark, folder)
    return quality.find_missing_keys(
        source.read("staged_answers"), source.read("answers")
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored rows that violate any of the seven foreign keys."""
    return quality.find_orphan_rows(TableFolder(spark, folder).tables())


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List the column constraint violations for each row of the staged batch."""
    source = TableFolder(spark, folder)
    staged_tables = (RESPONSES.staged(), ANSWERS.staged())
    return union_all(
        quality.find_constraint_violations(source.read(table.name), table)
        for table in staged_tables
    )


def type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each answer type and question type, ranked by descending frequency."""
    source = TableFolder(spark, folder)
    return quality.count_type_frequencies(
        source.read("answers"), source.read("form_items")
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, data type and non-null count of every column in the four tables."""
    return quality.profile_columns(TableFolder(spark, folder).tables().by_name())
