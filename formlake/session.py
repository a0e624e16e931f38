"""Spark configuration that the jobs rely on, and SparkSession helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

QUERY_DEFAULTS = {
    # One form or question can account for a large share of all rows. By default Spark won't split a skewed
    # join partition if that adds a downstream shuffle, but the shuffle costs far less than the skew.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # All join keys are strings, which are slow to sort. Prefer a shuffled hash join when all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}

# JSON and text are small on disk but slow to process, so allow input splits far below the default 4 MB.
TEXT_SCAN_DEFAULTS = {"spark.sql.files.openCostInBytes": "256KB"}

# These take effect only at application startup. A sync runs hundreds of small queries, so avoid recompiling
# generated code and capturing the Python call site of every column expression.
APPLICATION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = QUERY_DEFAULTS
) -> list[str]:
    """Apply ``defaults`` without overriding user or cluster settings, and return the keys that were set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated from its files, is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can scan it without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
