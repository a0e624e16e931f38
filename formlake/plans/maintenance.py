"""Warehouse maintenance jobs: staged batch merges, refreshes, compaction, exports and bulk changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators import choices, erasure, flatten, key_changes, payloads
from formlake.operators.overview import overview
from formlake.operators.quality import to_findings, validate_rows
from formlake.operators.relational import first_per_key
from formlake.schemas import ANSWERS, RESPONSES
from formlake.scratch import Scratch
from formlake.session import run_in_parallel
from formlake.sources.folder import TableFolder
from formlake.sources.sql_database import SqlDatabase
from formlake.sources.tsv import read_tsv, write_tsv
from formlake.warehouse import merging, nps_series
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.compaction import TARGET_BYTES
from formlake.warehouse.reporting import tracked_overview
from formlake.warehouse.tables import CatalogTables


def insert_new_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged answers with first-write-wins semantics; ``added`` flags the inserted rows."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths("answers"))
    bookmark = warehouse.bookmark("answers")
    merging.insert_staged(warehouse, ANSWERS, source.read("staged_answers"))
    existing_df = bookmark.before("answers").withColumn("added", F.lit(False))
    return existing_df.unionByName(
        bookmark.added("answers").withColumn("added", F.lit(True))
    )


def upsert_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged responses and return every stored row with its merge ``action``."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths("responses"))
    actions_df = merging.upsert_staged_responses(
        warehouse, source.read("staged_responses")
    )
    merged_df = warehouse.read("responses").join(
        actions_df.select("id", "action"), "id", "left"
    )
    return merged_df.fillna("unchanged", ["action"])


def upsert_form_items(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert form items from the current definitions and return every item with its merge ``action``.

    Items that are no longer defined are retained and marked ``absent`` because old answers reference them.
    """
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths("form_items"))
    current_items_df = flatten.form_items(
        payloads.form_definitions(source.read("form_definitions"))
    )
    actions_df = merging.upsert(warehouse, "form_items", current_items_df)
    return (
        warehouse.read("form_items")
        .join(actions_df, "id", "left")
        .fillna("absent", ["action"])
    )


def materialize_nps_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the NPS time series, load the staged batch and return the rebuilt table."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths())
    merging.store_nps_daily(warehouse)
    merging.load_staged_batch(
        warehouse, source.read("staged_responses"), source.read("staged_answers")
    )
    return warehouse.read(merging.STORED_NPS_DAILY)


def refresh_changed_nps(spark: SparkSession, folder: str, parts: int = 64) -> DataFrame:
    """Materialize the NPS series, apply staged inserts and deletions, then refresh it and return the changes."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths())
    nps_series.store_series(warehouse, parts)
    merging.insert_staged_batch(
        warehouse, source.read("staged_responses"), source.read("staged_answers")
    )
    merging.apply_deletions(warehouse, source.read("key_changes"))
    return nps_series.refresh_series(warehouse)


def report_from_stored_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create the views, load the staged batch, then query the views for tracked questions from a new session."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths())
    warehouse.define_views()
    merging.insert_staged_batch(
        warehouse, source.read("staged_responses"), source.read("staged_answers")
    )

    reader = CatalogTables(spark.newSession(), warehouse.database, warehouse.prefix)
    report_df = tracked_overview(
        reader, TableFolder(reader.spark, folder).read("tracked_fields")
    )
    return Scratch(spark, "report").keep(report_df)


def form_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table, with one row per question version and the period it was observed."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark, attach=source.paths("form_items"))
    merging.store_item_history(warehouse, source.read("form_definitions"))
    return warehouse.read(merging.ITEM_HISTORY)


def compact_warehouse(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Backfill responses and answers by day, compact their files to about ``target_bytes`` and return all rows."""
    source = TableFolder(spark, folder)
    warehouse = Warehouse.trial(spark)
    table_names = ("responses", "answers")
    merging.backfill_by_day(warehouse, *map(source.read, table_names))
    warehouse.compact(target_bytes, names=table_names)
    responses, answers = map(warehouse.read, table_names)
    rows_df = overview(
        {
            "responses": responses.withColumn("response", F.col("id")),
            "answers": answers,
        },
        "response",
    )
    return rows_df.select(
        "table_name", "id", "form", "response", "content", "landed", "submitted"
    )


def load_sql_database(
    spark: SparkSession, folder: str, database: SqlDatabase | None = None
) -> DataFrame:
    """Load responses into a new SQL table, insert the valid staged responses and return the table.

    The default database is embedded in this process and unreachable from executors in other processes.
    On a cluster, pass a database that the executors can connect to.
    """
    source = TableFolder(spark, folder)
    database = database or SqlDatabase.embedded(spark)
    valid_df, findings_df = validate_rows(
        source.read("staged_responses"), RESPONSES, ("null", "too_long", "not_ascii")
    )
    database.create_table(RESPONSES)
    run_in_parallel(
        spark,
        [
            lambda: database.insert_new(RESPONSES, source.read("responses")),
            lambda: Warehouse.trial(spark).quarantine(findings_df),
        ],
    )
    database.insert_new(RESPONSES, first_per_key(valid_df, ["id"], ["load_seq"]))
    return database.read(RESPONSES)


def export_batch_tsv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export both staging tables as TSV and return the answers read back from the export.

    Each table is written to a new subdirectory of ``target``, which defaults to a scratch directory.
    """
    source = TableFolder(spark, folder)
    target = target or Scratch(spark, "export").path
    table_names = ("staged_responses", "staged_answers")
    run_in_parallel(
        spark,
        (
            partial(write_tsv, source.read(name), f"{target}/{name}")
            for name in table_names
        ),
    )
    return read_tsv(spark, f"{target}/staged_answers", ANSWERS.staged())


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply cascading deletes, write the resulting tables and return the deleted rows."""
    source = TableFolder(spark, folder)
    delete_result = key_changes.delete_cascading(
        source.tables(), source.read("key_changes")
    )
    Warehouse.trial(spark).load(delete_result.tables.by_name())
    return delete_result.removed


def erase_from_replies(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Erase responses and forms marked for deletion from the response pages and return the erasures per page.

    The cleaned archive is written to the new directory ``target``, which defaults to a scratch directory.
    """
    source = TableFolder(spark, folder)
    target = target or f"{Scratch(spark, 'archive').path}/response_pages.parquet"
    cleaned_df = erasure.write_cleaned_archive(
        source.read("response_pages"), source.read("key_changes"), target
    )
    return cleaned_df.select("page_id", "action", "erased", "kept_ids", "payload")


def cascade_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Apply cascading ID changes, write the tables, quarantine rejected requests and return the changed cells."""
    source = TableFolder(spark, folder)
    rekey_result = key_changes.rekey_cascading(
        source.tables(), source.read("key_changes")
    )
    warehouse = Warehouse.trial(spark)
    warehouse.load(rekey_result.tables.by_name())
    warehouse.quarantine(to_findings(rekey_result.refused, "key_changes", "change_id"))
    return rekey_result.changed_cells


def resolve_rekey_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each chain of ID changes to its final ID and flag cycles."""
    return key_changes.resolve_chains(TableFolder(spark, folder).read("key_changes"))


def migrate_answer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate answers to the current key format, drop duplicates caused by legacy keys and return the changes."""
    source = TableFolder(spark, folder)
    migration = key_changes.migrate_answer_keys(
        source.read("answers"), source.read("form_items")
    )
    Warehouse.trial(spark).append("answers", migration.answers)
    return migration.changes


def migrate_choice_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Convert choice answers from delimited labels to JSON where unambiguous; return their old and current values."""
    warehouse = Warehouse.trial(
        spark, attach=TableFolder(spark, folder).paths("answers")
    )
    outcomes_df = merging.migrate_choices(warehouse).select(
        "id", "old_answer", "outcome"
    )
    is_converted = (F.col("outcome") == choices.CONVERTED).alias("converted")
    return (
        warehouse.read("answers")
        .join(outcomes_df, "id")
        .select("id", "field", "old_answer", "answer", is_converted)
    )
