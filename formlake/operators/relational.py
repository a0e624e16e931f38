"""Skew-resistant relational helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a window, so each task deduplicates its rows before the shuffle.
    """
    return _one_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"_chosen.{name}" for name in rows.columns)
    )


def find_matching_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the keys of ``stored`` that occur in ``batch``, which has one row per key.

    An anti or outer join can't broadcast its preserved side, so joining a batch to a table would
    shuffle every stored key for even the smallest batch. Filtering the table with a semi join first
    only needs a scan of its keys, provided Spark finds the batch small enough to broadcast.
    """
    return stored.select(*keys).join(batch.select(*keys), list(keys), "left_semi")


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``. The batch is read twice."""
    return batch.join(
        find_matching_keys(stored, batch, keys), list(keys), "left_anti"
    ).select(*batch.columns)


def prepare_skew_join_lookup(per_key: DataFrame, *keys: str) -> DataFrame:
    """Repartition a lookup that was just grouped or joined by ``keys`` for a skew join on those keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from the join's
    own shuffle. The lookup is already partitioned by ``keys``, so change its partitioning to force that shuffle.
    """
    return per_key.repartition(F.xxhash64(*keys))


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to an aggregate that has one row per key."""
    return rows.join(prepare_skew_join_lookup(per_key, *keys), list(keys), how)


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated once per row.

    Spark inlines a projected expression into each filter that is pushed below it, which would parse
    a payload several times. Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return rows.select("*", F.explode(F.array(expression)).alias(name))


def explode_rollup_scopes(per_form: DataFrame, form_column: str) -> DataFrame:
    """Explode each row into one row per rollup scope: its form, its ``workspace`` and the whole account."""
    scope_ids = {
        "form": F.col(form_column),
        "workspace": F.coalesce("workspace", F.lit("")),
        "all": F.lit(""),
    }
    scopes = [
        F.struct(F.lit(scope).alias("scope"), scope_id.alias("scope_id"))
        for scope, scope_id in scope_ids.items()
    ]
    return per_form.select("*", F.inline(F.array(*scopes)))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array column of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
