"""Jobs that create the warehouse and sync it from recorded API payloads."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators.overview import overview
from formlake.operators.relational import union_all
from formlake.schemas import ANSWERS, RESPONSES, Tables, get_form_column
from formlake.scratch import Scratch
from formlake.session import create_small_dataframe
from formlake.sources.folder import TableFolder
from formlake.streaming.ingest import sync_forms
from formlake.warehouse.catalog import STORED_TABLES, VIEWS, Warehouse
from formlake.warehouse.retry import retry_quarantined, get_retryable_rows
from formlake.warehouse.schedule import run_schedule
from formlake.warehouse.sync import overwrite_with_snapshot, sync


class _SimulatedFailure(Exception):
    """Raised to interrupt the first sync when testing failure recovery."""


def _create_trial_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a trial warehouse seeded with the tables and sync log in ``folder``."""
    source = TableFolder(spark, folder)
    return Warehouse.trial(
        spark, {"synclog": source.read("sync_log")}, attach=source.paths()
    )


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create, load and recreate the tables and views; return row counts after loading and after recreating.

    Recreating the warehouse leaves only the sync log and the initial option row.
    """
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark)

    def count_rows() -> DataFrame:
        relations = {
            (table.name, "table"): warehouse.read(table.name) for table in STORED_TABLES
        }
        relations |= {(name, "view"): warehouse.view(name) for name in VIEWS}
        return union_all(
            df.agg(
                F.lit(name).alias("name"),
                F.lit(kind).alias("kind"),
                F.count("*").alias("rows"),
            )
            for (name, kind), df in relations.items()
        )

    warehouse.create()
    warehouse.load(source.tables().by_name() | {"synclog": source.read("sync_log")})
    loaded_counts_df = Scratch(spark, "counts").keep(
        count_rows().withColumnRenamed("rows", "rows_loaded")
    )
    warehouse.create()
    return loaded_counts_df.join(
        count_rows().withColumnRenamed("rows", "rows_after_rerun"), ["name", "kind"]
    )


def first_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load into an empty warehouse, verify it and return all stored rows."""
    warehouse = Warehouse.trial(spark)
    sync(spark, folder, warehouse, restart=True, verify=True)
    return overview(warehouse.tables().by_name())


def _rows_added_by_sync(
    spark: SparkSession, folder: str, cursors_per_form: bool
) -> DataFrame:
    warehouse = _create_trial_warehouse(spark, folder)
    bookmark = warehouse.bookmark(*Tables._fields)
    sync(
        spark,
        folder,
        warehouse.database,
        warehouse.prefix,
        cursors_per_form=cursors_per_form,
    )
    return overview({name: bookmark.added(name) for name in Tables._fields})


def incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the regular incremental sync from the stored cursors and return the inserted rows."""
    return _rows_added_by_sync(spark, folder, cursors_per_form=False)


def per_form_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync with per-form cursors so a high-traffic form cannot advance the cursor past another's late responses."""
    return _rows_added_by_sync(spark, folder, cursors_per_form=True)


def full_resync(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly full resync, which backfills late rows and deletes nothing; return counts per table and form."""
    warehouse = _create_trial_warehouse(spark, folder)
    bookmark = warehouse.bookmark(*Tables._fields)
    report = sync(spark, folder, warehouse, restart=True, count_by_form=True)
    count_dfs = [
        df.groupBy(
            F.lit(name).alias("table_name"), F.col(get_form_column(name)).alias("form")
        ).agg(F.count("*").alias(metric))
        for name in Tables._fields
        for metric, df in (
            ("rows_before", bookmark.before(name)),
            ("added", bookmark.added(name)),
        )
    ]
    metrics = ["rows_before", "fetched", "added", "set_aside"]
    return (
        union_all([report.by_form, *count_dfs])
        .fillna(0, metrics)
        .groupBy("table_name", "form")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .withColumn("rows_after", F.col("rows_before") + F.col("added"))
    )


def updating_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync with upserts to capture edits and later submissions; return the inserted and updated rows."""
    warehouse = _create_trial_warehouse(spark, folder)
    bookmark = warehouse.bookmark(*Tables._fields)
    sync(spark, folder, warehouse, update=True)
    return overview({name: bookmark.added(name) for name in Tables._fields})


def set_aside_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed payloads and foreign key violations quarantined by an initial sync, with reasons."""
    warehouse = Warehouse.trial(spark)
    sync(spark, folder, warehouse, restart=True)
    return warehouse.read("quarantine").select(
        "source", "source_id", "item_index", "reason"
    )


def retry_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load responses first, then their forms and questions, and retry the quarantined rows.

    Return each row with its missing reference in ``reason`` and, if it was not inserted, ``still_missing``.
    """
    source = TableFolder(spark, folder)
    warehouse = _create_trial_warehouse(spark, folder)

    def get_pending_rows(reason_col: str) -> DataFrame:
        df = overview(
            {
                table.name: get_retryable_rows(warehouse, table)
                for table in (RESPONSES, ANSWERS)
            },
            "reason",
        )
        return df.withColumn(
            "reason", F.substring_index("reason", "_", -1)
        ).withColumnRenamed("reason", reason_col)

    sync(spark, source, warehouse, restart=True, responses_only=True)
    reasons_df = Scratch(spark, "reasons").keep(
        get_pending_rows("reason").select("table_name", "id", "reason")
    )
    sync_forms(
        warehouse, source.read("form_list_pages"), source.read("form_definitions")
    )
    bookmark = warehouse.bookmark("responses", "answers")
    retry_quarantined(warehouse)
    inserted_df = overview(
        {name: bookmark.added(name) for name in ("responses", "answers")}
    )
    outcomes_df = union_all([inserted_df, get_pending_rows("still_missing")]).join(
        reasons_df, ["table_name", "id"]
    )
    return outcomes_df.select(
        "table_name", "id", "form", "content", "reason", "still_missing"
    )


def dry_run_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run a sync without writing and return one row with its cursors, batch sizes and latest landing time."""
    source = TableFolder(spark, folder)
    report = sync(spark, source, source, dry_run=True)
    batch_sizes = [report.fetched[name] for name in Tables._fields]
    return create_small_dataframe(
        spark,
        [
            (
                report.cursors.landed,
                report.cursors.submitted,
                *batch_sizes,
                report.newest_landed,
            )
        ],
        "landed_cursor timestamp_ntz, submitted_cursor timestamp_ntz, forms bigint, form_items bigint, "
        "responses bigint, answers bigint, newest_landed timestamp_ntz",
    )


def resume_stopped_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure between the answer and response writes, rerun the sync and return row counts."""
    warehouse = _create_trial_warehouse(spark, folder)
    bookmark = warehouse.bookmark(*Tables._fields)
    initial_tables = {name: bookmark.before(name) for name in Tables._fields}
    initial_tables["synclog"] = TableFolder(spark, folder).read("sync_log")

    def fail_after_answers(loaded_table: str) -> None:
        if loaded_table == "answers":
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        sync(
            spark,
            folder,
            warehouse.database,
            warehouse.prefix,
            on_loaded=fail_after_answers,
        )
    sync(spark, folder, warehouse.database, warehouse.prefix)

    def get_table_counts(name: str) -> DataFrame:
        return (
            warehouse.read(name)
            .agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids"))
            .select(
                F.lit(name).alias("table_name"),
                initial_tables[name].agg(F.count("*")).scalar().alias("rows_before"),
                F.col("rows").alias("rows_after"),
                F.col("ids").alias("distinct_ids"),
            )
        )

    return union_all(map(get_table_counts, initial_tables))


def scheduled_sync_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental sync per recorded day, with a full resync on Sundays; return one row per run."""
    return run_schedule(
        _create_trial_warehouse(spark, folder),
        TableFolder(spark, folder).read("response_pages"),
    )


def overwrite_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the four tables with a compact snapshot of the current extract and return the answers."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths())
    overwrite_with_snapshot(warehouse, source.replies())
    return warehouse.read("answers").selectExpr(
        "id",
        "form AS form_id",
        "response AS response_id",
        "field AS field_id",
        "answer",
    )


def sync_and_refresh_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Resync the warehouse from the API payloads and return each question's NPS before and after."""
    warehouse = Warehouse.trial(spark, attach=TableFolder(spark, folder).paths())
    warehouse.define_views(["nps"])

    def read_nps(suffix: str) -> DataFrame:
        return warehouse.view("nps").selectExpr(
            "struct(form_id, field_name) AS question",
            f"total AS total_{suffix}",
            f"nps AS nps_{suffix}",
        )

    before_df = Scratch(spark, "scores").keep(read_nps("before"))
    sync(spark, folder, warehouse, restart=True)
    return (
        read_nps("after")
        .join(before_df, "question", "left")
        .select("question.*", "total_before", "total_after", "nps_before", "nps_after")
        .fillna(0, ["total_before"])
    )
