"""Idempotent streaming sinks backed by warehouse tables.

Spark retries an uncommitted micro-batch with the same batch id and input. All sinks here rely on that,
and their write volume is proportional to the batch size. Each table is therefore tied to one
checkpoint: to restart a job from scratch, use new tables too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formlake.operators.relational import last_per_key
from formlake.schemas import Table
from formlake.scratch import UniqueFolder, list_subfolders
from formlake.session import apply_defaults
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.tables import sql_text

# Without a watermark, state grows with the data, so use RocksDB to keep it off the executor heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with trigger interval ``every``, or an ``availableNow`` trigger if it is None."""
    spark = stream.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )

    # The number of state partitions is fixed on the first run, so use one per core. The query copies
    # the session config when it starts, so the overrides can be unset afterwards.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    applied_keys = apply_defaults(spark, STREAM_DEFAULTS | shuffle_conf)
    try:
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _with_batch_id(table: Table, name: str) -> Table:
    return replace(table, name=name, types={**table.types, "batch_id": "bigint"})


class KeyedTable:
    """A table that supports upserts by key.

    Parquet has no in-place updates, so changed rows are appended to ``<name>_versions`` with their batch
    id, and the catalog view ``<name>`` exposes the latest version of each key. Superseded versions are
    dropped every ``compact_every`` batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        keys: Sequence[str],
        compact_every: int = 100,
    ):
        self._warehouse = warehouse
        self._table = table
        self._keys = list(keys)
        self._versions = f"{table.name}_versions"
        self._compact_every = compact_every

        warehouse.create_table(_with_batch_id(table, self._versions))
        columns = [
            f"`{c}`" if c in keys else f"max_by(`{c}`, batch_id) AS `{c}`"
            for c in table.columns
        ]
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {warehouse.full_name(table.name)} AS SELECT {', '.join(columns)} "
            f"FROM {warehouse.full_name(self._versions)} GROUP BY ALL"
        )

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the latest row before ``batch_id`` for each key in ``keys_df``, using a null-safe join."""
        versions = self._warehouse.read(self._versions).filter(
            F.col("batch_id") < batch_id
        )
        join_condition = [versions[key].eqNullSafe(keys_df[key]) for key in self._keys]
        return self._latest(versions.join(keys_df, join_condition, "left_semi")).drop(
            "batch_id"
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the output of a batch. ``df`` must have one row per key."""
        self._warehouse.append(
            self._versions, df.withColumn("batch_id", F.lit(batch_id))
        )
        if batch_id and batch_id % self._compact_every == 0:
            # This batch may still be retried, so retain the latest versions that precede it.
            versions = self._warehouse.read(self._versions)
            is_committed = F.col("batch_id") < batch_id
            compacted = self._latest(versions.filter(is_committed)).unionByName(
                versions.filter(~is_committed)
            )
            self._warehouse.replace(self._versions, compacted)

    def _latest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self._keys, ["batch_id"])


class BatchTable:
    """An append-only table that commits each batch atomically.

    Each batch is written as a partition of ``<name>_parts``, and :meth:`compact` merges the recent ones into one.
    The catalog view ``<name>`` reads merged partitions up to a boundary batch id and single-batch partitions after
    it, so advancing the boundary swaps them atomically. Each row is compacted at most once.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._table = _with_batch_id(table, table.name)
        self._parts = f"{table.name}_parts"
        if warehouse.exists(table.name) and not warehouse.exists(self._parts):
            raise ValueError(
                f"{warehouse.full_name(table.name)} exists already, and is no view of {self._parts}"
            )

        parts = replace(
            table,
            name=self._parts,
            types={**self._table.types, "kind": "string", "last_batch": "bigint"},
        )
        warehouse.create_table(parts, "PARTITIONED BY (kind, last_batch)")
        self._home = warehouse.details(self._parts)["location"]
        self._publish("CREATE VIEW IF NOT EXISTS", boundary=-1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the output of a batch, unless an earlier attempt already committed it."""
        if batch_id > self._merged_up_to() and batch_id not in self._listed("single"):
            self._add(
                "single",
                batch_id,
                df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            )

    def compact(self) -> None:
        """Compact the batches written since the last call, and finish any interrupted compaction."""
        batch_ids = self._listed("single")
        last_merged_id = self._merged_up_to()
        if not batch_ids:
            return
        if max(batch_ids) > last_merged_id:
            unmerged = self._warehouse.read(self._parts).filter(
                f"kind = 'single' AND last_batch > {last_merged_id}"
            )
            self._add("merged", max(batch_ids), unmerged.hint("rebalance"))
        self._publish("ALTER VIEW", boundary=max(last_merged_id, *batch_ids))
        self._alter(
            "DROP "
            + ", ".join(_partition_clause("single", batch_id) for batch_id in batch_ids)
        )
        for folder in list_subfolders(self._warehouse.spark, self._home):
            if folder.rpartition("/")[2].startswith("single-"):
                UniqueFolder.release(folder)

    def _add(self, kind: str, last_batch: int, df: DataFrame) -> None:
        folder = UniqueFolder(self._warehouse.spark, self._home, f"{kind}-{last_batch}")
        df.select(*self._table.columns).write.mode("append").parquet(folder.path)
        self._alter(
            f"ADD {_partition_clause(kind, last_batch)} LOCATION {sql_text(folder.path)}"
        )

    def _listed(self, kind: str) -> list[int]:
        """Return the last batch id of each partition of the given ``kind``."""
        name = self._warehouse.full_name(self._parts)
        partitions = self._warehouse.spark.sql(
            f"SHOW PARTITIONS {name} PARTITION (kind = '{kind}')"
        ).collect()
        return [int(partition.rpartition("=")[2]) for (partition,) in partitions]

    def _merged_up_to(self) -> int:
        return max(self._listed("merged"), default=-1)

    def _publish(self, command: str, boundary: int) -> None:
        view, parts = map(self._warehouse.full_name, (self._table.name, self._parts))
        self._warehouse.spark.sql(
            f"{command} {view} AS SELECT * EXCEPT (kind, last_batch) FROM {parts} "
            f"WHERE (kind = 'merged' AND last_batch <= {boundary}) OR (kind = 'single' AND last_batch > {boundary})"
        )

    def _alter(self, clause: str) -> None:
        self._warehouse.spark.sql(
            f"ALTER TABLE {self._warehouse.full_name(self._parts)} {clause}"
        )


def _partition_clause(kind: str, last_batch: int) -> str:
    return f"PARTITION (kind = '{kind}', last_batch = {last_batch})"
