"""Compaction of the small files left by frequent syncs, without losing, duplicating or modifying rows.

Only files under half the target size are read. Their rows are rewritten as one new load, clustered by form, in files of
about the target size. The view hides that load until it has been read back and validated against its source files, then
swaps it in atomically. The cost is therefore proportional to the data in the small files, and queries see each row
exactly once even if a run is interrupted. As with any rewrite, existing DataFrames over the table must be recreated.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.operators.quality import require_same_rows
from formlake.operators.relational import union_all
from formlake.schemas import get_form_column
from formlake.scratch import UniqueFolder, qualify_path
from formlake.session import create_small_dataframe
from formlake.warehouse.loads import ATTACHED_LOAD_ID, ViewLayout, LoadPartitionedTable

TARGET_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    """Compaction metrics for one table."""

    table_name: str
    files_before: int
    files_after: int
    files_merged: int = 0
    bytes_merged: int = 0


def compact_table(
    table: LoadPartitionedTable,
    target_bytes: int = TARGET_BYTES,
    fold_edits: bool = False,
    adopt: bool = False,
) -> CompactionResult:
    """Compact the small files of ``table`` if that reduces the file count, and clean up after any interrupted run.

    Rows superseded by edits are dropped from the compacted files. Those in large files are still filtered out by the
    view, which costs a join on every read; with ``fold_edits``, the loads that contain them are rewritten too.

    With ``adopt``, attached files of any size are copied into the table's own files, which have Bloom filters, so
    small syncs no longer have to scan their ids. The original files are not modified.
    """
    if target_bytes < 2:
        raise ValueError("The target size must be at least 2 bytes")
    (layout, latest_load_id), min_file_bytes = (
        _clean_up_unreferenced_loads(table),
        target_bytes // 2,
    )
    stale_load_ids = _find_loads_with_superseded_rows(table, layout, min_file_bytes)
    forced_load_ids = (stale_load_ids if fold_edits else []) + (
        [ATTACHED_LOAD_ID] if adopt and layout.attached else []
    )
    retain_edits = not set(stale_load_ids) <= set(forced_load_ids)
    is_small = F.col("file_bytes") < min_file_bytes
    force_rewrite = F.col("load_id").isin(forced_load_ids)

    files = (
        list_files(table, layout)
        .filter("shown")
        .withColumn("goes", is_small | force_rewrite)
    )
    agg_exprs = (
        "count(*) AS files",
        "count_if(goes) AS merged",
        "sum(if(goes, file_bytes, 0)) AS size",
    )
    load_stats = files.groupBy("load_id").agg(*map(F.expr, agg_exprs)).collect()
    files_before, files_merged, bytes_merged = (
        sum(row[name] for row in load_stats) for name in ("files", "merged", "size")
    )
    num_partitions = table.catalog.details(layout.store).get(
        "num_buckets"
    ) or math.ceil(bytes_merged / target_bytes)
    # Edits are stored in separate files, so each task may write two files.
    if not files_merged or (
        num_partitions * (1 + retain_edits) >= files_merged and not forced_load_ids
    ):
        return CompactionResult(table.name, files_before, files_before)

    current_df = table.rows(layout, f"load_id <= {latest_load_id}", origin=True)
    # Use two separate filters so that each can prune files before they are opened.
    source_df = current_df.filter(is_small).union(
        current_df.filter(~is_small & force_rewrite)
    )
    sort_keys = [*["edit"] * retain_edits, get_form_column(table.name), "id"]
    compacted_df = source_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    load_id = latest_load_id + 1
    table.publish(layout._replace(hidden=(load_id,)))
    table.write(
        layout.store,
        compacted_df,
        range(load_id, load_id + 1),
        is_edit=F.col("edit") if retain_edits else None,
    )
    try:
        require_same_rows(
            source_df,
            table.rows(ViewLayout(layout.store), f"load_id = {load_id}"),
            table.columns,
            table.name,
        )
        table.publish(
            _exclude_merged_files(
                layout._replace(edited=retain_edits), load_stats, min_file_bytes
            )
        )
    finally:
        layout, _ = _clean_up_unreferenced_loads(table)
    return CompactionResult(
        table.name,
        files_before,
        list_files(table, layout).filter("shown").count(),
        files_merged,
        bytes_merged,
    )


def list_files(table: LoadPartitionedTable, layout: ViewLayout) -> DataFrame:
    """Return ``(load_id, path, file_bytes, shown)`` for all of a table's files, without opening them."""
    catalog = table.catalog

    def read_file_metadata(name: str, load_id: Column) -> DataFrame:
        reader = catalog.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        columns = (
            load_id.cast("bigint").alias("load_id"),
            "path",
            F.col("_metadata.file_size").alias("file_bytes"),
        )
        return reader.load(catalog.details(name)["location"]).select(*columns)

    listings = [
        read_file_metadata(
            layout.store, F.regexp_extract("path", r"/load_id=(\d+)/edit=\d/[^/]*$", 1)
        )
    ]
    load_ids = {
        int(re.match(r"load_id=(\d+)", name)[1])
        for name in catalog.partitions(layout.store)
    } - set(layout.hidden)
    if layout.attached:
        listings.append(
            read_file_metadata(f"{layout.store}_attached", F.lit(ATTACHED_LOAD_ID))
        )
        load_ids.add(ATTACHED_LOAD_ID)
    min_sizes = dict(layout.trimmed)
    min_sizes_df = create_small_dataframe(
        catalog.spark,
        [(load_id, min_sizes.get(load_id, 0)) for load_id in load_ids],
        "load_id long, floor long",
    )
    files = union_all(listings).join(min_sizes_df, "load_id", "left")
    return files.withColumn(
        "shown", F.expr("coalesce(file_bytes >= floor, false)")
    ).drop("floor")


def _find_loads_with_superseded_rows(
    table: LoadPartitionedTable, layout: ViewLayout, min_file_bytes: int
) -> list[int]:
    """Return the ids of loads whose large files contain a row superseded by a later edit."""
    if not layout.edited:
        return []
    versions = table.rows(layout._replace(edited=False), origin=True)
    edits = versions.filter("edit = 1").selectExpr(
        "id AS edited_id", "load_id AS edited_in"
    )
    large_file_rows = versions.filter(F.col("file_bytes") >= min_file_bytes)
    superseded = large_file_rows.join(
        edits, F.expr("id = edited_id AND load_id < edited_in"), "left_semi"
    )
    return [row.load_id for row in superseded.select("load_id").distinct().collect()]


def _exclude_merged_files(
    layout: ViewLayout, load_stats: list, min_file_bytes: int
) -> ViewLayout:
    """Return a layout that excludes the files counted as ``merged`` in ``load_stats``."""
    fully_merged_ids = {row.load_id for row in load_stats if row.merged == row.files}
    min_sizes = dict(layout.trimmed) | {
        row.load_id: min_file_bytes for row in load_stats if row.merged
    }
    return layout._replace(
        attached=layout.attached and ATTACHED_LOAD_ID not in fully_merged_ids,
        hidden=tuple(sorted(fully_merged_ids - {ATTACHED_LOAD_ID})),
        trimmed=tuple(
            (load_id, min_size)
            for load_id, min_size in sorted(min_sizes.items())
            if load_id not in fully_merged_ids
        ),
    )


def _clean_up_unreferenced_loads(table: LoadPartitionedTable) -> tuple[ViewLayout, int]:
    """Unregister data that the view no longer references, deleting only the files written by this application."""
    catalog, (layout, latest_load_id) = table.catalog, table.state()
    location = qualify_path(catalog.spark, catalog.details(layout.store)["location"])
    hidden_partitions = [
        f"load_id = {load_id}, edit = {edit}"
        for load_id in layout.hidden
        for edit in (0, 1)
    ]
    catalog.drop_partitions(layout.store, hidden_partitions)
    for load_id in layout.hidden:
        UniqueFolder.release(f"{location}/load_id={load_id}")
    for load_id, min_size in layout.trimmed:
        UniqueFolder.release_small_files(f"{location}/load_id={load_id}", min_size)
    if layout.hidden:
        layout = layout._replace(hidden=())
        table.publish(layout)
    table.drop_side_tables(in_use=layout)
    catalog.spark.catalog.refreshTable(catalog.full_name(layout.store))
    return layout, latest_load_id
