"""Order-dependent operations that never sort a whole table, or all rows of a hot key, in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.scratch import Scratch
from formlake.session import create_small_dataframe


def assign_range_partitions(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Range-partition by ``order`` into partitions of similar size, and add the partition id as ``name``.

    Spark resamples the range boundaries on every evaluation, so the result is materialized.
    """
    partitioned = df.repartitionByRange(*order).withColumn(name, F.spark_partition_id())
    return Scratch(df.sparkSession, "ranges").keep(partitioned)


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers by ``order``, which must have no ties.

    The rows are range-partitioned, sorted and numbered within each partition, then materialized.
    The row counts, one per shuffle partition, are collected to compute each partition's offset.
    """
    spark = df.sparkSession
    partitioned = Scratch(spark, "numbering").keep(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    first_row_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=start
    )
    offsets = [
        (partition_id, first - min_serial)
        for (partition_id, min_serial, _), first in zip(
            partition_stats, first_row_numbers
        )
    ]
    with_offsets = partitioned.join(
        F.broadcast(
            create_small_dataframe(spark, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def slice_rows(
    df: DataFrame, key: str, slices: Sequence[range], name: str
) -> DataFrame:
    """Return the rows whose zero-based index, ordered by the unique ``key``, falls in one of ``slices``.

    Each task keeps only its smallest keys, up to the end of the last slice. These are merged and
    numbered, and the selected keys are joined back to their rows.
    """
    smallest_keys = (
        df.select(key).orderBy(key).limit(max(bounds.stop for bounds in slices))
    )
    numbered = smallest_keys.withColumn(
        name, F.row_number().over(Window.orderBy(key)).cast("bigint") - 1
    )
    in_slice = reduce(
        or_, (F.col(name).between(bounds.start, bounds.stop - 1) for bounds in slices)
    )
    # The limit drops no rows. It lowers Spark's size estimate for the keys, so the join can avoid a shuffle.
    return df.join(numbered.filter(in_slice).limit(sum(map(len, slices))), key).select(
        name, *df.columns
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add a skew-safe ``lag`` of ``value`` as ``name``, partitioned by ``keys`` and sorted by ``order``.

    ``slot`` splits the ordering into contiguous ranges, such as hours. The lag is first computed
    within each slot. Only the first and last row of each slot enter the window across slots, so a
    window partition holds one slot, or two rows per slot, however many rows the key has.
    """
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    lagged = df.withColumn("_slot", slot).withColumns(
        {
            "_neighbour": F.lag(value).over(slot_window),
            "_opens": F.lag(F.lit(False), 1, True).over(slot_window),
            "_closes": F.lead(F.lit(False), 1, True).over(slot_window),
        }
    )
    interior_slot = F.when(~(F.col("_opens") | F.col("_closes")), F.col("_slot"))
    boundary_window = Window.partitionBy(*keys, interior_slot).orderBy(*order)
    previous_value = F.when(
        F.col("_opens"), F.lag(value).over(boundary_window)
    ).otherwise(F.col("_neighbour"))
    return lagged.select(*df.columns, previous_value.alias(name))


def fill_date_gaps(
    periods: DataFrame,
    keys: Sequence[str],
    date_column: str,
    step_days: int,
    count_columns: Sequence[str],
) -> DataFrame:
    """Add a row for each missing date between the first and last date of each key.

    ``periods`` has one row per key and date, so the window size is bounded by the date range. In
    the added rows, ``count_columns`` are 0 and all other value columns are null.
    """
    next_date = F.lead(date_column).over(Window.partitionBy(*keys).orderBy(date_column))
    exploded = periods.withColumn(
        "_days", F.coalesce(F.datediff(next_date, date_column), F.lit(1))
    ).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("_days") - 1, F.lit(step_days))).alias(
            "_offset"
        ),
    )

    def fill_column(column: str) -> Column:
        if column in keys:
            return F.col(column)
        if column == date_column:
            return F.date_add(date_column, F.col("_offset")).alias(date_column)
        fill_value = 0 if column in count_columns else None
        return (
            F.when(F.col("_offset") == 0, F.col(column))
            .otherwise(fill_value)
            .alias(column)
        )

    return exploded.select(*map(fill_column, periods.columns))
