"""Tests for small-file compaction: file selection, read consistency and cleanup."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from formlake.operators.quality import LoadMismatchError
from formlake.schemas import ANSWERS, RESPONSES, Table
from formlake.scratch import UniqueFolder
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.compaction import compact_table
from formlake.warehouse.loads import LoadPartitionedTable
from formlake.warehouse.merging import backfill_by_day
from tests.support import ts, parquet_file_sizes, make_df

TARGET_FILE_BYTES = 100_000


def forms(spark, start, stop, num_files=1, version="first"):
    """Generate form rows, sized so that 1,000 rows fill most of a target-size file."""
    title_expr = f"sha2(concat(id, '{version}'), 256) AS title"
    null_exprs = (
        f"string(NULL) AS {name}" for name in ("workspace", "url", "description")
    )
    df = spark.range(start, stop, numPartitions=num_files)
    return df.selectExpr(
        "string(id) AS id",
        "cast(NULL AS timestamp_ntz) AS updated",
        title_expr,
        *null_exprs,
    )


def content(warehouse):
    return sorted(warehouse.read("forms").select("id", "title").collect())


def test_compacts_daily_loads_to_one_file_per_table_and_cleans_up(spark):
    landed_by_id = {
        "a": ts("2024-01-01 23:59"),
        "b": ts("2024-01-02"),
        "c": ts("2024-01-02 10:00"),
        "d": None,
    }
    responses = make_df(
        spark,
        RESPONSES,
        [{"id": row_id, "landed": landed} for row_id, landed in landed_by_id.items()],
    )
    answers = make_df(
        spark,
        ANSWERS,
        [
            {"id": row_id, "response": row_id, "answer": ""}
            for row_id in ("a", "d", "lost")
        ],
    )
    warehouse = Warehouse.trial(spark)
    backfill_by_day(warehouse, responses, answers)
    table_names = warehouse.names(".*")
    for _ in range(2):
        warehouse.compact(names=["responses", "answers"])

    log_df = warehouse.read("compactions").sort("timestamp", "table_name")
    expected_log = [
        ("answers", 2, 1),
        ("responses", 3, 1),
        ("answers", 1, 1),
        ("responses", 1, 1),
    ]
    assert (
        log_df.select("table_name", "files_before", "files_after").collect()
        == expected_log
    )
    for name, df in (("responses", responses), ("answers", answers)):
        assert sorted(warehouse.read(name).collect()) == sorted(df.collect())
        assert (
            len(
                parquet_file_sizes(
                    warehouse.details(warehouse.data[name].store)["location"]
                )
            )
            == 1
        )
    assert (
        sorted(warehouse.names(".*")) == sorted([*table_names, "compactions"])
        and warehouse.superseded_files().isEmpty()
    )


def test_bin_packs_small_files_to_target_size_and_skips_large_files(spark, tmp_path):
    forms(spark, 0, 1_000).union(forms(spark, 1_000, 1_600, 3)).write.parquet(
        str(tmp_path / "theirs")
    )
    attached_files = parquet_file_sizes(tmp_path)
    warehouse = Warehouse.trial(spark, attach={"forms": str(tmp_path / "theirs")})
    table = warehouse.data["forms"]
    table.append(forms(spark, 2_000, 3_000).union(forms(spark, 3_000, 3_600, 3)))
    table.append(forms(spark, 4_000, 6_000, 8))
    location = warehouse.details(table.store)["location"]
    expected = content(warehouse)
    large_files = {
        file: size
        for file, size in parquet_file_sizes(location).items()
        if size >= TARGET_FILE_BYTES // 2
    }

    assert compact_table(table, TARGET_FILE_BYTES)[1:4] == (16, 6, 14)
    files_after = parquet_file_sizes(location)
    assert (
        len(large_files) == 1
        and len(files_after) == 5
        and large_files.items() < files_after.items()
        and parquet_file_sizes(tmp_path) == attached_files
    )
    assert all(
        TARGET_FILE_BYTES // 2 <= size <= TARGET_FILE_BYTES
        for size in files_after.values()
    )
    # Corrupt the attached files that were compacted to verify they are not read again.
    for file in (
        file for file, size in attached_files.items() if size < TARGET_FILE_BYTES // 2
    ):
        file.write_bytes(bytes(attached_files[file]))
    assert content(warehouse) == expected
    assert (
        compact_table(table, TARGET_FILE_BYTES)[1:4] == (6, 6, 0)
        and parquet_file_sizes(location) == files_after
    )

    assert compact_table(table, 100 * TARGET_FILE_BYTES)[1:3] == (6, 1)
    assert content(warehouse) == expected and sorted(warehouse.names("forms.*")) == [
        "forms",
        table.store,
    ]


def test_updates_to_rows_in_large_files_are_merged_on_read_until_rewritten(spark):
    warehouse = Warehouse.trial(spark, {"forms": forms(spark, 0, 1_000)})
    table = warehouse.data["forms"]
    table.append(forms(spark, 1_000, 1_010, 2))
    for version in ("second", "third"):
        table.append(forms(spark, 995, 1_005, version=version), is_edit=F.lit(True))
    expected = content(warehouse)
    assert len(expected) == 1_010

    assert compact_table(table, TARGET_FILE_BYTES)[1:4] == (5, 3, 4)
    assert content(warehouse) == expected and table.state()[0].edited
    assert compact_table(table, TARGET_FILE_BYTES, fold_edits=True)[1:4] == (3, 1, 3)
    assert content(warehouse) == expected and not table.state()[0].edited
    assert warehouse.read(table.store).count() == len(expected)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, monkeypatch):
    warehouse = Warehouse.trial(spark)
    original_sql = spark.sql
    table = warehouse.data["forms"]
    failure_points = [
        (" AS SELECT", 1),
        ("newest_load", 1),
        ("formlake.layout", 3),
        (" AS SELECT", 2),
        ("DROP IF EXISTS", 1),
    ]
    for i, (sql_fragment, occurrence) in enumerate(failure_points):
        table.append(forms(spark, 10 * i, 10 * i + 10, 2))
        matched_statements = []

        def failing_sql(statement):
            matched_statements.extend([statement] * (sql_fragment in statement))
            if len(matched_statements) >= occurrence:
                raise OSError("killed")
            return original_sql(statement)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
            patch.setattr(spark, "sql", failing_sql)
            compact_table(table)
        assert sorted(int(row.id) for row in content(warehouse)) == list(
            range(10 * i + 10)
        )

    compact_table(table)
    assert (
        len(content(warehouse)) == 50
        and len(parquet_file_sizes(warehouse.details(table.store)["location"])) == 1
    )


def test_compaction_aborts_when_rewritten_data_differs(spark, monkeypatch):
    warehouse = Warehouse.trial(spark, {"forms": forms(spark, 0, 10, 3)})
    original_write = LoadPartitionedTable.write
    rows_before = content(warehouse)
    files_before = parquet_file_sizes(warehouse.location)

    def write_corrupted(table, store, rows, *args, **kwargs):
        original_write(
            table,
            store,
            rows.withColumn("url", F.when(F.col("id") == "7", "")),
            *args,
            **kwargs,
        )

    monkeypatch.setattr(LoadPartitionedTable, "write", write_corrupted)
    with pytest.raises(LoadMismatchError, match="'7'"):
        compact_table(warehouse.data["forms"])
    assert (
        content(warehouse) == rows_before
        and parquet_file_sizes(warehouse.location) == files_before
    )


def test_superseded_files_from_previous_application_are_listed_but_not_deleted(
    spark, monkeypatch
):
    warehouse = Warehouse.trial(
        spark, {"forms": forms(spark, 0, 1_000).union(forms(spark, 1_000, 1_010, 2))}
    )
    warehouse.append("forms", forms(spark, 1_010, 1_020))
    monkeypatch.setattr(UniqueFolder, "_made", {})
    compact_table(warehouse.data["forms"], TARGET_FILE_BYTES)
    superseded = [
        Path(urlsplit(row.path).path) for row in warehouse.superseded_files().collect()
    ]
    assert len(superseded) == 3 and len(content(warehouse)) == 1_020
    for file in superseded:
        file.unlink()
    assert len(content(warehouse)) == 1_020


def test_compacts_bucketed_table_to_one_file_per_bucket(spark):
    table = LoadPartitionedTable(
        Warehouse.trial(spark), Table("numbers", {"id": "bigint", "form": "string"})
    )
    table.create("CLUSTERED BY (id) INTO 3 BUCKETS")
    for start in (0, 50):
        table.append(spark.range(start, start + 50).withColumn("form", F.lit("F")))
    assert [compact_table(table)[1:4] for _ in range(2)] == [(6, 3, 6), (3, 3, 0)]
    assert sorted(row.id for row in table.catalog.read("numbers").collect()) == list(
        range(100)
    )
