"""Tests that compare order-dependent operators with an in-memory sort, using many partitions and a skewed key."""

import random

import pytest
from pyspark.sql import functions as F

from formlake.operators import ordering
from formlake.session import create_small_dataframe
from tests.support import spark_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_rows_are_numbered_without_gaps(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, 5, 5, rng.randrange(50)]), f"id{i}")
        for i in range(2000)
    ]
    numbered_df = ordering.with_row_numbers(
        create_small_dataframe(spark, rows, "v int, id string"),
        [F.asc_nulls_last("v"), "id"],
        "n",
    )
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    assert sorted((row.n, (row.v, row.id)) for row in numbered_df.collect()) == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    "slices",
    [[range(3), range(700, 704)], [range(1, 4), range(2, 6)], [range(990, 5000)]],
)
def test_slice_rows_uses_code_point_order(spark, slices):
    rng = random.Random(1)
    ids = [
        "",
        *(
            rng.choice(["aa", "aa", "aB", "Z", "\uffff", "😑"]) + str(i)
            for i in range(999)
        ),
    ]
    sliced_df = ordering.slice_rows(
        create_small_dataframe(spark, [[row_id] for row_id in ids], "id string"),
        "id",
        slices,
        "index",
    )
    expected = [
        (index, row_id)
        for index, row_id in enumerate(sorted(ids))
        if any(index in index_range for index_range in slices)
    ]
    assert sorted(map(tuple, sliced_df.collect())) == expected


def test_slice_rows_avoids_full_sort_for_ids_with_common_prefix(spark):
    df = spark.range(50_000).selectExpr(
        "concat('answer-', lpad(49999 - id, 5, '0')) AS id", "'x' AS text"
    )
    sliced_df = ordering.slice_rows(df, "id", [range(1), range(700, 702)], "index")
    assert sorted(row[:2] for row in sliced_df.collect()) == [
        (n, f"answer-{n:05}") for n in (0, 700, 701)
    ]
    assert (
        "TakeOrderedAndProject(limit=702"
        in sliced_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lag_crosses_time_bucket_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabc"), time, rng.choice([None, time]))
        for time in sorted(rng.sample(range(3000), 400))
    ]
    df = create_small_dataframe(spark, rows, "key string, time int, value int")
    lagged_df = ordering.with_lag(
        df, ["key"], F.floor(F.col("time") / 40), ["time"], "value", "previous"
    )
    latest_by_key, expected = {}, {}
    for key, time, value in rows:
        expected[time], latest_by_key[key] = latest_by_key.get(key), value
    assert {row.time: row.previous for row in lagged_df.collect()} == expected
