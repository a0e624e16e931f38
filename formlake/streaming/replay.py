"""Replay static tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formlake.scratch import Scratch
from formlake.session import run_in_parallel


def replay(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all rows of ``tables`` in batches through streaming file sources.

    ``start_query(*streams, checkpoint=path)`` is called after each batch and processes all available data,
    like a scheduled job, so every run after the first resumes from the checkpoint. Rows are assigned to
    batches by a hash of their first column.
    """
    spark = tables[0].sparkSession
    with Scratch(spark, "replay") as scratch:

        def stage_table(table_index: int, df: DataFrame) -> None:
            batch_index = F.pmod(F.xxhash64(df.columns[0]), F.lit(num_batches))
            writer = df.withColumn("delivery", batch_index).write.partitionBy(
                "delivery"
            )
            writer.parquet(f"{scratch.path}/held/{table_index}")

        run_in_parallel(
            spark,
            (
                partial(stage_table, *indexed_table)
                for indexed_table in enumerate(tables)
            ),
        )
        streams = [
            spark.readStream.schema(df.schema).parquet(
                f"{scratch.path}/inbox/{table_index}/*"
            )
            for table_index, df in enumerate(tables)
        ]
        for batch_index in range(num_batches):
            for table_index in range(len(tables)):
                scratch.move(
                    f"held/{table_index}/delivery={batch_index}",
                    f"inbox/{table_index}/{batch_index}",
                )
            start_query(
                *streams, checkpoint=f"{scratch.path}/checkpoint"
            ).awaitTermination()
