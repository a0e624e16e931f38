"""Tests for creating, replacing and merging into warehouse tables."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from formlake.operators import key_changes
from formlake.operators.quality import find_constraint_violations, find_orphan_rows
from formlake.plans import answers_sql, maintenance_sql, scores_sql, syncs
from formlake.schemas import ANSWERS, FORM_ITEMS, FORMS, RESPONSES, Tables
from formlake.scratch import UniqueFolder
from formlake.sources.folder import TableFolder
from formlake.warehouse import merging
from formlake.warehouse.catalog import Warehouse
from tests.support import assert_same_rows, make_df, read_rows, collect_dicts, run_sql

VIEW_RESULTS = {
    "super_answers": answers_sql.SUPER_ANSWERS,
    "nps": scores_sql.NPS_SUMMARY,
    "nps_daily": scores_sql.NPS_DAILY,
}


@pytest.fixture
def source(spark, odd_folder):
    return TableFolder(spark, odd_folder)


@pytest.fixture
def warehouse(spark, source):
    return Warehouse.trial(spark, source.tables().by_name())


def table_names(warehouse):
    tables_df = warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").filter(
        "NOT isTemporary"
    )
    return sorted(
        re.sub("__[0-9a-f]{8}$", "__loads", row.tableName)
        for row in tables_df.collect()
    )


def test_recreating_warehouse_preserves_only_sync_log(spark, odd_folder):
    run_count = len(read_rows(odd_folder, "sync_log"))
    assert sorted(
        map(tuple, syncs.create_warehouse(spark, odd_folder).collect())
    ) == sorted(
        [
            *(
                (name, "table", len(read_rows(odd_folder, name)), 0)
                for name in Tables._fields
            ),
            *(
                (name, "view", len(run_sql(odd_folder, sql)), 0)
                for name, sql in VIEW_RESULTS.items()
            ),
            ("options", "table", 1, 1),
            ("synclog", "table", run_count, run_count),
        ]
    )


def test_views_are_queryable_and_reflect_table_changes(spark, source, tmp_path):
    warehouse = Warehouse(spark, "shop", "shop_")
    warehouse.create(location=str(tmp_path / "it's 100% here"))
    bookmark = warehouse.bookmark("forms")
    warehouse.load(source.tables().by_name())
    assert bookmark.added("forms").count() == 4
    for name, sql in VIEW_RESULTS.items():
        assert_same_rows(
            spark.newSession().sql(f"SELECT * FROM shop.shop_{name}"),
            run_sql(source.path, sql),
        )
    warehouse.replace("forms", warehouse.read("forms").filter("id = 'fA'"))
    assert [
        row.form_id
        for row in spark.sql(
            "SELECT DISTINCT form_id FROM shop.shop_nps_daily"
        ).collect()
    ] == ["fA"]


@pytest.mark.parametrize(
    ("database", "prefix"), [("a; DROP", ""), ("", ""), ("fine", "a.b")]
)
def test_rejects_unsafe_sql_identifiers(spark, database, prefix):
    with pytest.raises(ValueError):
        Warehouse(spark, database, prefix)


def test_failed_replace_leaves_existing_rows_readable(spark, warehouse):
    tables_before = table_names(warehouse)
    with pytest.raises(SparkRuntimeException, match="broken"):
        warehouse.replace(
            "forms",
            warehouse.read("forms").withColumn(
                "title", F.raise_error("broken").cast("string")
            ),
        )
    assert warehouse.read("forms").count() == 4
    warehouse.replace("forms", make_df(spark, FORMS, [{"id": "only"}]))
    assert [row.id for row in warehouse.read("forms").collect()] == ["only"]
    assert table_names(warehouse) == tables_before
    assert not warehouse.unused_folders()


def test_unused_folders_from_previous_application_are_listed_but_not_deleted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(UniqueFolder, "_made", {})
    backing_tables = {name: table.store for name, table in warehouse.data.items()} | {
        "options": "options"
    }
    old_locations = {
        name: warehouse.details(table_name)["location"]
        for name, table_name in backing_tables.items()
    }
    warehouse.replace("forms", make_df(spark, FORMS, [{"id": "new"}]))
    assert warehouse.unused_folders() == [old_locations["forms"]]
    warehouse.create()
    assert warehouse.read("forms").isEmpty()
    assert warehouse.unused_folders() == sorted(old_locations.values())
    assert spark.read.parquet(old_locations["forms"]).count() == 4


def test_compaction_preserves_rows_and_reduces_file_count(source, warehouse):
    merging.insert_staged(warehouse, ANSWERS, source.read("staged_answers"))
    rows = collect_dicts(warehouse.read("answers"))
    files = warehouse.read("answers").inputFiles()
    warehouse.compact()
    assert_same_rows(warehouse.read("answers"), rows)
    assert len(warehouse.read("answers").inputFiles()) < len(files)


def test_finds_constraint_violations_from_table_definition(spark):
    rows = [
        {"load_seq": 1, "id": "q", "form": "F", "position": 0, "name": "😑" * 45},
        {
            "load_seq": 2,
            "id": "q",
            "form": None,
            "position": -1,
            "name": "x" * 46,
            "type": "é",
        },
    ]
    violations = find_constraint_violations(
        make_df(spark, FORM_ITEMS.staged(), rows), FORM_ITEMS
    ).collect()
    assert sorted(row[1:] for row in violations) == [
        (2, "form", "null"),
        (2, "id", "duplicate"),
        (2, "name", "too_long"),
        (2, "position", "negative"),
        (2, "type", "not_ascii"),
    ]


def test_insert_and_quarantine_are_idempotent(source, warehouse):
    assert merging.insert_staged(warehouse, ANSWERS, source.read("staged_answers")) > 0
    assert merging.insert_staged(warehouse, ANSWERS, source.read("staged_answers")) == 0
    expected = {
        (str(row["load_seq"]), f"{column}_null")
        for row in read_rows(source.path, "staged_answers")
        for column in ("id", "form", "response", "sequence", "field")
        if row[column] is None
    }
    assert sorted(
        (row.source_id, row.reason) for row in warehouse.read("quarantine").collect()
    ) == sorted(expected)


def test_repeated_upsert_does_not_rewrite_files(source, warehouse):
    merging.upsert_staged_responses(warehouse, source.read("staged_responses"))
    files = warehouse.read("responses").inputFiles()
    rerun_df = merging.upsert_staged_responses(
        warehouse, source.read("staged_responses")
    )
    assert {row.action for row in rerun_df.collect()} == {"unchanged"}
    assert warehouse.read("responses").inputFiles() == files


def test_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    def read_parquet_bytes(folder):
        return {
            file: file.read_bytes()
            for file in Path(urlsplit(str(folder)).path).rglob("*.parquet")
        }

    bytes_written = []
    for size in (10, 100_000):
        folder = tmp_path / str(size)
        existing_df = spark.range(size).selectExpr(
            "string(id) AS id", "'F' AS form", "md5(string(id)) AS agent"
        )
        existing_df.write.parquet(str(folder))
        source_files = read_parquet_bytes(folder)
        warehouse = Warehouse.trial(spark, attach={"responses": str(folder)})
        for agent in ("first edit", "second edit"):
            rows = [
                {"id": response_id, "form": "F", "agent": agent}
                for response_id in ("3", "new")
            ]
            merging.upsert(
                warehouse, "responses", make_df(spark, RESPONSES, rows).coalesce(1)
            )
        upserted_df = warehouse.read("responses").filter("id IN ('3', 'new')")
        assert [row.agent for row in upserted_df.collect()] == ["second edit"] * 2
        bytes_written.append(
            sum(map(len, read_parquet_bytes(warehouse.location).values()))
        )
        warehouse.replace("responses", warehouse.read("responses"))
        assert warehouse.read("responses").count() == size + 1
        assert read_parquet_bytes(folder) == source_files
    assert bytes_written[0] == bytes_written[1]


def test_batch_without_answers_does_not_rewrite_time_series(spark, source, warehouse):
    merging.store_nps_daily(warehouse)
    files = warehouse.read(merging.STORED_NPS_DAILY).inputFiles()
    assert not merging.load_staged_batch(
        warehouse, source.read("staged_responses"), make_df(spark, ANSWERS.staged(), [])
    )
    assert warehouse.read(merging.STORED_NPS_DAILY).inputFiles() == files
    assert not any(name.endswith("__next") for name in table_names(warehouse))


def test_store_item_history_is_idempotent(source, warehouse):
    merging.store_item_history(warehouse, source.read("form_definitions"))
    versions = collect_dicts(warehouse.read(merging.ITEM_HISTORY))
    merging.store_item_history(warehouse, source.read("form_definitions"))
    assert_same_rows(warehouse.read(merging.ITEM_HISTORY), versions)


def test_cascading_delete_removes_exactly_the_reported_rows_and_is_idempotent(
    source, warehouse
):
    deletion = key_changes.delete_cascading(
        warehouse.tables(), source.read("key_changes")
    )
    warehouse.replace_tables(deletion.tables)
    deleted_keys = {(row.table_name, row.id) for row in deletion.removed.collect()}
    for name, df in warehouse.tables().by_name().items():
        assert_same_rows(
            df,
            (
                row
                for row in read_rows(source.path, name)
                if (name, row["id"]) not in deleted_keys
            ),
        )
    assert key_changes.delete_cascading(
        warehouse.tables(), source.read("key_changes")
    ).removed.isEmpty()


def test_cascading_rekey_updates_exactly_the_expected_values(source, warehouse):
    rekey_result = key_changes.rekey_cascading(
        warehouse.tables(), source.read("key_changes")
    )
    warehouse.replace_tables(rekey_result.tables)
    expected = {
        name: {row["id"]: row for row in read_rows(source.path, name)}
        for name in Tables._fields
    }
    updates = run_sql(source.path, maintenance_sql.CASCADE_REKEY)
    for update in updates:
        expected[update["table_name"]][update["id"]][update["column_name"]] = update[
            "new_value"
        ]
    for name, df in warehouse.tables().by_name().items():
        assert_same_rows(df, expected[name].values())
    assert (
        find_orphan_rows(warehouse.tables()).count()
        == find_orphan_rows(source.tables()).count()
    )

    request_ids = {
        row["change_id"]
        for row in read_rows(source.path, "key_changes")
        if row["operation"] == "rekey"
    }
    rejected = collect_dicts(rekey_result.refused)
    assert len(rejected) + sum(
        update["column_name"] == "id" for update in updates
    ) == len(request_ids)
    assert {row["reason"] for row in rejected} >= {
        "no_new_id",
        "superseded",
        "unknown_id",
        "id_taken",
    }


def test_answer_key_migration_is_idempotent(source):
    migration = key_changes.migrate_answer_keys(
        source.read("answers"), source.read("form_items")
    )
    changes = {row.id: row for row in migration.changes.collect()}
    expected = [
        row | ({"id": changes[row["id"]].new_id} if row["id"] in changes else {})
        for row in read_rows(source.path, "answers")
        if row["id"] not in changes or changes[row["id"]].action == "rekeyed"
    ]
    assert_same_rows(migration.answers, expected)
    assert len({row["id"] for row in expected}) == len(expected)
    assert key_changes.migrate_answer_keys(
        migration.answers, source.read("form_items")
    ).changes.isEmpty()
