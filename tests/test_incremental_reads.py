"""Tests that a sync's reads of stored tables scale with batch size and return the same results as a full scan."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from formlake.operators.cursors import read_cursors
from formlake.schemas import RESPONSES
from formlake.warehouse import loads
from formlake.warehouse.catalog import Warehouse
from tests.support import ts, parquet_file_sizes, make_df, spark_settings

EDGE_CASE_IDS = ["it's", "back\\slash", "${env:HOME}", "a ", "A", "", "😑\n"]


def make_large_responses_df(spark):
    null_exprs = (
        f"string(NULL) AS {name}" for name in ("ip_address", "agent", "referer")
    )
    timestamp_exprs = (
        f"timestamp_ntz'2024-01-01' + id * interval 1 second AS {name}"
        for name in ("landed", "submitted")
    )
    return spark.range(200_000, numPartitions=10).selectExpr(
        "md5(string(id)) AS id", "'F' AS form", *timestamp_exprs, *null_exprs
    )


def look_up(warehouse, batch_df):
    """Return the stored IDs that match the batch and the total number of rows output by the scan nodes."""
    with spark_settings(warehouse.spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = warehouse.with_ids("responses", batch_df)
        ids = sorted(row.id for row in matched_df.collect())
    scans = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    return ids, sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


@pytest.fixture(scope="module")
def large(spark):
    warehouse = Warehouse.trial(spark, {"responses": make_large_responses_df(spark)})
    edge_case_df = make_df(
        spark, RESPONSES, [{"id": row_id, "form": "G"} for row_id in EDGE_CASE_IDS]
    )
    warehouse.append("responses", edge_case_df.coalesce(1))
    return warehouse


def test_small_batch_lookup_finds_all_matches_without_full_scan(
    spark, large, monkeypatch
):
    existing_id = large.read("responses").filter("form = 'F'").first().id
    lookup_ids = [
        existing_id,
        None,
        "a",
        *EDGE_CASE_IDS,
        *(f"{i:x}7" for i in range(200)),
    ]
    batch_df = make_df(spark, RESPONSES, [{"id": row_id} for row_id in lookup_ids])
    matched_ids, rows_read = look_up(large, batch_df)
    assert (
        matched_ids == sorted([existing_id, *EDGE_CASE_IDS]) and 0 < rows_read < 21_000
    )
    monkeypatch.setattr(loads, "PROBED_IDS", 10)
    full_scan_ids, rows_read = look_up(large, batch_df)
    assert full_scan_ids == matched_ids and rows_read >= 200_000


def test_adopting_attached_files_avoids_full_scan_and_preserves_updates(
    spark, tmp_path
):
    make_large_responses_df(spark).write.parquet(str(tmp_path / "theirs"))
    attached_files = parquet_file_sizes(tmp_path)
    warehouse = Warehouse.trial(spark, attach={"responses": str(tmp_path / "theirs")})
    existing_id = warehouse.read("responses").first().id
    warehouse.data["responses"].append(
        make_df(spark, RESPONSES, [{"id": existing_id, "form": "G"}]),
        is_edit=F.lit(True),
    )
    batch_df = make_df(
        spark,
        RESPONSES,
        [{"id": row_id} for row_id in (existing_id, *(f"{i:x}7" for i in range(200)))],
    )
    matched_ids, rows_read = look_up(warehouse, batch_df)
    assert matched_ids == [existing_id] and rows_read >= 200_000

    runs = [
        warehouse.compact(
            min(attached_files.values()), names=["responses"], adopt=True
        )[0]
        for _ in range(2)
    ]
    assert [run.files_merged for run in runs] == [11, 0] and parquet_file_sizes(
        tmp_path
    ) == attached_files
    assert dict(warehouse.read("responses").groupBy("form").count().collect()) == {
        "F": 199_999,
        "G": 1,
    }
    matched_ids, rows_read = look_up(warehouse, batch_df)
    assert matched_ids == [existing_id] and 0 < rows_read < 30_000


def test_cursors_read_only_loads_since_last_sync(spark):
    old_row = {
        "id": "old",
        "form": "F",
        "landed": ts("2024-01-01"),
        "submitted": ts("2024-01-02"),
    }
    warehouse = Warehouse.trial(
        spark, {"responses": make_df(spark, RESPONSES, [old_row])}
    )
    warehouse.cursors(per_form=True)
    # Corrupt the first load so that any attempt to reread it fails.
    for file in parquet_file_sizes(
        warehouse.details(warehouse.data["responses"].store)["location"]
    ):
        file.write_bytes(b"not parquet")
    warehouse.append(
        "responses",
        make_df(
            spark, RESPONSES, [{"id": "new", "form": "G", "landed": ts("2025-01-01")}]
        ),
    )
    cursors = warehouse.cursors(per_form=True)
    assert (cursors.landed, cursors.submitted) == (
        ts("2025-01-01"),
        old_row["submitted"],
    )
    assert cursors.by_form.filter("form = 'F'").first() == (
        "F",
        old_row["landed"],
        old_row["submitted"],
    )


def test_cursors_match_full_scan_after_updates_deletes_and_failures(spark, monkeypatch):
    warehouse = Warehouse.trial(spark)
    lookback = timedelta(hours=1)
    table = warehouse.data["responses"]

    def make_responses_df(*specs):
        rows = [
            (row_id, form, *(day and ts(f"2024-03-{day} 02:30") for day in days))
            for row_id, form, *days in specs
        ]
        records = [
            dict(zip(("id", "form", "landed", "submitted"), row)) for row in rows
        ]
        return make_df(spark, RESPONSES, records).coalesce(1)

    def assert_cursors_match_full_scan():
        actual = warehouse.cursors(True, lookback)
        expected = read_cursors(warehouse.read("responses"), True, lookback)
        assert actual == expected and sorted(actual.by_form.collect()) == sorted(
            expected.by_form.collect()
        )

    def replace_then_fail(name, watermarks_df):
        Warehouse.replace(warehouse, name, watermarks_df)
        raise OSError("killed")

    assert_cursors_match_full_scan()
    table.append(
        make_responses_df(
            ("a", "F", 10, 11),
            ("b", "F", 12, None),
            ("c", "G", 13, 20),
            ("d", "H", None, None),
        )
    )
    assert_cursors_match_full_scan()
    table.append(
        make_responses_df(("b", "F", 12, 14), ("c", "H", 11, None)), is_edit=F.lit(True)
    )
    assert_cursors_match_full_scan()

    table.append(make_responses_df(("e", "F", 25, 26)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(warehouse, "replace", replace_then_fail)
        warehouse.cursors(per_form=True)
    table.append(make_responses_df(("e", "F", 10, 10)), is_edit=F.lit(True))
    warehouse.compact(names=["responses"])
    assert_cursors_match_full_scan()
    warehouse.replace("responses", warehouse.read("responses").filter("id != 'b'"))
    assert_cursors_match_full_scan()
