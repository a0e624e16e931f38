"""Reprocess rows quarantined by a sync once their missing parent records arrive, without refetching any data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.operators.quality import from_findings, deduplicate_findings
from formlake.operators.relational import first_per_key, union_all
from formlake.schemas import DATA_TABLES, QUARANTINE, Table, Tables
from formlake.scratch import Scratch
from formlake.warehouse import loading
from formlake.warehouse.catalog import Warehouse


def _is_retryable(*table_names: str) -> Column:
    return F.col("source").isin(*table_names) & F.col("reason").startswith("unknown_")


def get_retryable_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows of ``table`` quarantined for a missing form, response or field, along with their ``reason``."""
    return from_findings(
        warehouse.read(QUARANTINE.name).filter(_is_retryable(table.name)), table
    )


def retry_quarantined(warehouse: Warehouse) -> dict[str, int]:
    """Insert quarantined rows whose parents now exist or are inserted with them, and return the count per table.

    Valid rows are deduplicated by id, preferring submitted responses over drafts and then the row that sorts first.
    Unresolved rows stay quarantined with an updated reason, and other findings are preserved.
    The quarantine table is rewritten last, so an interrupted retry loses no data and is completed by the next one.
    """
    warehouse.create_table(QUARANTINE)
    with Scratch(warehouse.spark, "retry") as scratch:
        retryable_dfs = scratch.keep_all(
            {
                table.name: get_retryable_rows(warehouse, table).drop("reason")
                for table in DATA_TABLES
            }
        )
        checked_dfs = scratch.keep_all(loading.check(warehouse, scratch, retryable_dfs))
        inserted_counts, unresolved_dfs = {}, {}
        for name, df in checked_dfs.items():
            valid_df, drafts_last = loading.sound(df), [F.isnull("submitted")] * (
                name == "responses"
            )
            inserted_counts[name] = warehouse.append_and_count(
                name, first_per_key(valid_df, ["id"], [*drafts_last, *valid_df.columns])
            )
            unresolved_dfs[name] = df.join(
                valid_df.select("id"), "id", "left_anti"
            ).select(*df.columns)
        non_retryable_df = warehouse.read(QUARANTINE.name).filter(
            ~_is_retryable(*Tables._fields)
        )
        warehouse.replace(
            QUARANTINE.name,
            union_all(
                [
                    non_retryable_df,
                    deduplicate_findings(loading.set_aside(unresolved_dfs)),
                ]
            ),
        )
    return inserted_counts
