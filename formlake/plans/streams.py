"""Streaming jobs, backfilled from stored tables.

Each input table is replayed in batches, and the job is stopped and resumed between batches. The result
is the job's output table after the final batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formlake.operators.relational import union_all
from formlake.sources.folder import TableFolder
from formlake.streaming import ingest, reports
from formlake.streaming.replay import replay
from formlake.warehouse.catalog import Warehouse


def stream_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Stream response pages into the warehouse and return the inserted responses and answers."""
    source = TableFolder(spark, folder)
    api_payloads = source.replies()
    warehouse = Warehouse.trial(spark, attach=source.paths())
    bookmark = warehouse.bookmark("responses", "answers")
    ingest.sync_forms(
        warehouse, api_payloads.form_list_pages, api_payloads.form_definitions
    )
    replay([api_payloads.response_pages], partial(ingest.sync_responses, warehouse))
    return union_all(
        [
            bookmark.added("responses").selectExpr(
                "'responses' AS table_name", "id", "id AS response"
            ),
            bookmark.added("answers").selectExpr(
                "'answers' AS table_name", "id", "response", "field", "answer"
            ),
        ]
    )


def stream_response_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each response from landing to submission and return its latest state."""
    warehouse = Warehouse.trial(spark)
    replay(
        [TableFolder(spark, folder).read("response_pages")],
        partial(ingest.track_response_state, warehouse),
    )
    return warehouse.read(ingest.RESPONSE_STATE.name)


def stream_detractor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit exactly one alert per detractor score as response pages arrive."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark)
    job = partial(ingest.raise_detractor_alerts, warehouse, source.read("form_items"))
    replay([source.read("response_pages")], job)
    return warehouse.read(ingest.DETRACTOR_ALERTS.name)


def stream_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Update each question's NPS as answers arrive."""
    tables = TableFolder(spark, folder).tables()
    warehouse = Warehouse.trial(spark)
    replay([tables.answers], partial(reports.keep_nps, warehouse, tables))
    return warehouse.read(reports.CURRENT_NPS.name)


def stream_daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily landings, submissions and conversion rate as responses arrive, including arbitrarily late data."""
    warehouse = Warehouse.trial(spark)
    replay(
        [TableFolder(spark, folder).read("responses")],
        partial(reports.keep_daily_conversion, warehouse),
    )
    return warehouse.read(reports.DAILY_CONVERSION.name)


def stream_super_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a denormalized answer table from separate response and answer streams."""
    tables = TableFolder(spark, folder).tables()
    warehouse = Warehouse.trial(spark)
    replay(
        [tables.responses, tables.answers],
        partial(reports.keep_wide_answers, warehouse, tables),
    )
    return warehouse.read(reports.WIDE_ANSWERS.name).select(
        *reports.WIDE_ANSWERS.columns
    )
