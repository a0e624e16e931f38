"""Idempotent merges of pre-flattened batches into warehouse tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.operators import choices, key_changes, nps, payloads
from formlake.operators.item_history import build_item_versions
from formlake.operators.quality import to_findings, validate_rows
from formlake.operators.relational import (
    first_per_key,
    last_per_key,
    matching_condition_names,
)
from formlake.schemas import ANSWERS, RESPONSES, Table
from formlake.scratch import Scratch
from formlake.session import run_in_parallel
from formlake.warehouse.catalog import Warehouse

STORED_NPS_DAILY = "nps_daily_mv"
ITEM_HISTORY = "form_item_history"


def insert_staged(warehouse: Warehouse, table: Table, staged_df: DataFrame) -> int:
    """Insert the earliest staged row for each new id and return the number of rows inserted.

    Rows missing a required value are quarantined.
    """
    valid_df, findings = validate_rows(staged_df, table)
    earliest_df = first_per_key(valid_df, ["id"], ["load_seq"])
    with Scratch(warehouse.spark, "insert") as scratch:

        def insert_new_rows() -> int:
            batch_df = scratch.keep(earliest_df)
            new_df = batch_df.join(
                warehouse.with_ids(table.name, batch_df).select("id"), "id", "left_anti"
            )
            return warehouse.append_and_count(table.name, new_df)

        inserted_count, _ = run_in_parallel(
            warehouse.spark, [insert_new_rows, partial(warehouse.quarantine, findings)]
        )
    return inserted_count


def insert_staged_batch(
    warehouse: Warehouse, responses: DataFrame, answers: DataFrame
) -> None:
    """Insert new staged answers and responses. Responses go last because they advance the cursors."""
    insert_staged(warehouse, ANSWERS, answers)
    insert_staged(warehouse, RESPONSES, responses)


def upsert(
    warehouse: Warehouse, name: str, incoming: DataFrame, optional: Collection[str] = ()
) -> DataFrame:
    """Upsert ``incoming``, which must have one row per id, into the table ``name``.

    A null in an ``optional`` column means no value was supplied, so the existing value is preserved.
    A submitted response is never overwritten by an unsubmitted version. Only new or changed rows are written.
    Returns ``(id, action, changed_columns)`` for each incoming row, where the action is ``inserted``,
    ``updated`` or ``unchanged``.
    """
    target_df = warehouse.read(name)
    scratch = Scratch(warehouse.spark, "upsert")
    incoming = scratch.advance("rows", incoming)
    row_struct = F.struct(*target_df.columns)
    source = F.col("given")
    new = F.col("new")
    old = F.col("old")
    merged_cols = [
        F.coalesce(source[c], old[c]).alias(c) if c in optional else source[c].alias(c)
        for c in target_df.columns
    ]
    should_update = new != old
    if name == RESPONSES.name:
        should_update &= source["submitted"].isNotNull() | old["submitted"].isNull()
    action = (
        F.when(old.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("unchanged")
    )
    changed_names = matching_condition_names(
        {column: ~new[column].eqNullSafe(old[column]) for column in target_df.columns}
    )
    changed_columns = F.when(should_update, F.array_join(changed_names, ","))

    existing_df = warehouse.with_ids(name, incoming).select(
        "id", row_struct.alias("old")
    )
    joined_df = incoming.select("id", row_struct.alias("given")).join(
        existing_df, "id", "left"
    )
    joined_df = joined_df.withColumn("new", F.struct(*merged_cols))
    merged_df = joined_df.select(
        "new.*", action.alias("action"), changed_columns.alias("changed_columns")
    )
    merged_df = scratch.advance("rows", merged_df)
    actions = {row.action for row in merged_df.select("action").distinct().collect()}
    if actions - {"unchanged"}:
        is_edit = F.col("action") == "updated" if "updated" in actions else None
        warehouse.data[name].append(
            merged_df.filter(F.col("action") != "unchanged"), is_edit
        )
    return merged_df.select("id", "action", "changed_columns")


def upsert_staged_responses(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Upsert staged responses, so that an unsubmitted response is updated when its submission arrives.

    The batch is deduplicated by id, preferring submitted rows and then the latest write. Rows
    missing a required value are quarantined.
    """
    valid_df, findings = validate_rows(staged_df, RESPONSES)
    latest_df = last_per_key(
        valid_df, ["id"], [F.col("submitted").isNotNull(), "load_seq"]
    )
    result_df, _ = run_in_parallel(
        warehouse.spark,
        [
            partial(upsert, warehouse, RESPONSES.name, latest_df),
            partial(warehouse.quarantine, findings),
        ],
    )
    return result_df


def backfill_by_day(
    warehouse: Warehouse, responses: DataFrame, answers: DataFrame
) -> None:
    """Backfill responses and answers with one load per landing date, as daily syncs would have written them.

    Answers use the date of their response, and rows without a date go into one extra load. Rows are not validated.
    """
    dated_responses = responses.withColumn("day", F.col("landed").cast("date"))
    days = sorted(
        day for (day,) in dated_responses.select("day").dropna().distinct().collect()
    )
    load_offset = F.coalesce(
        F.array_position(F.lit(days).cast("array<date>"), F.col("day")), F.lit(0)
    )
    response_days = dated_responses.selectExpr("id AS response", "day")
    tables = {
        "responses": dated_responses,
        "answers": answers.join(response_days, "response", "left"),
    }
    tasks = (
        partial(warehouse.data[name].append_series, df, len(days) + 1, load_offset)
        for name, df in tables.items()
    )
    run_in_parallel(warehouse.spark, tasks)


def apply_deletions(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply ``delete`` requests as cascading deletes and return ``(table_name, id, requested)`` per deleted row.

    Only tables with deleted rows are rewritten, so replaying the same requests writes nothing.
    """
    result = key_changes.delete_cascading(warehouse.tables(), requests)
    warehouse.replace_tables(result.tables, _changed_table_names(result.removed))
    return result.removed


def apply_rekeys(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply ``rekey`` requests to all affected tables, quarantine rejected requests, and return the changes."""
    result = key_changes.rekey_cascading(warehouse.tables(), requests)
    warehouse.quarantine(to_findings(result.refused, "key_changes", "change_id"))
    warehouse.replace_tables(result.tables, _changed_table_names(result.changed_cells))
    return result.changed_cells


def _changed_table_names(changes_df: DataFrame) -> list[str]:
    return [name for (name,) in changes_df.select("table_name").distinct().collect()]


def migrate_choices(warehouse: Warehouse) -> DataFrame:
    """Convert unambiguous legacy choice answers and return the result of :func:`choices.resolve_legacy_choices`.

    Only converted rows are written, as one load of edits. They introduce no new labels, so a rerun is a no-op.
    """
    resolved_df = choices.resolve_legacy_choices(warehouse.read("answers"))
    converted_df = resolved_df.filter(F.col("outcome") == choices.CONVERTED)
    if not converted_df.isEmpty():
        warehouse.data["answers"].append(converted_df, is_edit=F.lit(True))
    return resolved_df


def store_item_history(warehouse: Warehouse, form_definitions: DataFrame) -> None:
    """Rebuild ``form_item_history`` from the stored items and all recorded definitions, replacing it atomically."""
    versions_df = build_item_versions(
        warehouse.read("form_items"), payloads.form_definitions(form_definitions)
    )
    warehouse.replace(ITEM_HISTORY, versions_df)


def store_nps_daily(warehouse: Warehouse) -> None:
    """Rebuild the materialized NPS time series, replacing it atomically."""
    warehouse.replace(STORED_NPS_DAILY, nps.compute_daily(warehouse.tables()))


def load_staged_batch(
    warehouse: Warehouse, responses: DataFrame, answers: DataFrame
) -> bool:
    """Insert a staged batch and return whether it had answers, which triggers a rebuild of the materialized NPS series.

    This is a full refresh, because one late-arriving answer changes all subsequent cumulative values.
    """
    insert_staged_batch(warehouse, responses, answers)
    if answers.isEmpty():
        return False
    store_nps_daily(warehouse)
    return True
