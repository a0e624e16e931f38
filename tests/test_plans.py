"""Tests for physical query plans and job parameters."""

import pytest
from pyspark.sql import functions as F

from formlake.operators import nps, quality
from formlake.operators.relational import anti_join_stored, look_up
from formlake.plans import (
    answers,
    audits,
    audits_sql,
    extraction,
    scores,
    scores_sql,
    visits,
)
from formlake.schemas import FORM_ITEMS, FORMS, RESPONSES, Tables
from formlake.sources.folder import TableFolder
from formlake.warehouse.catalog import Warehouse
from tests.support import assert_same_rows, ts, make_df, run_sql, spark_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_single_question_lookup_pushes_filters_down_to_scans(spark, sample_folder):
    expected = run_sql(
        sample_folder, f"{scores_sql.TRACKED_NPS_SUMMARY} ORDER BY total DESC LIMIT 1"
    )
    form_id = expected[0]["form_id"]
    field_name = expected[0]["field_name"]
    assert_same_rows(
        scores.tracked_nps_summary(spark, sample_folder, form_id, field_name), expected
    )

    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            scores.tracked_nps_summary(spark, sample_folder, form_id, field_name)
        )
    scans = [line for line in plan.splitlines() if "answers.parquet" in line]
    assert scans and all(f"EqualTo(form,{form_id})" in scan for scan in scans)

    all_series = run_sql(sample_folder, scores_sql.TRACKED_NPS_EVOLUTION)
    expected_series = [
        row
        for row in all_series
        if (row["form_id"], row["field_name"]) == (form_id, field_name)
    ]
    assert_same_rows(
        scores.tracked_nps_evolution(spark, sample_folder, form_id, field_name),
        expected_series,
    )
    with pytest.raises(ValueError):
        scores.tracked_nps_summary(spark, sample_folder, form_id)


def test_row_slices_and_removed_characters_are_configurable(spark, odd_folder):
    sliced_df = answers.browse_answers(spark, odd_folder, first=2, start=100, stop=102)
    assert sorted(row.row_index for row in sliced_df.collect()) == [0, 1, 100, 101]
    cleaned = {
        tuple(row)[1:]
        for row in answers.clean_answer_text(spark, odd_folder, "😑\\ó").collect()
    }
    assert cleaned >= {("timo ", 2), ("backslash", 2), ("\u200b", 0), (None, 0)}


def test_conversion_reads_three_columns_and_shuffles_once(spark, sample_folder):
    plan = final_plan(visits.daily_conversion(spark, sample_folder))
    assert (
        "ReadSchema: struct<form:string,landed:timestamp_ntz,submitted:timestamp_ntz>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_denormalized_view_scans_each_table_once(spark, sample_folder):
    with spark_settings(spark, NO_BROADCAST):
        assert (
            final_plan(answers.super_answers(spark, sample_folder)).count("FileScan")
            == 4
        )


def test_orphan_detection_does_not_shuffle(spark, sample_folder):
    with spark_settings(spark, NO_BROADCAST):
        assert "Exchange hashpartitioning" not in final_plan(
            audits.orphan_rows(spark, sample_folder)
        )


@pytest.mark.parametrize("room", [1 << 20, 500])
def test_orphan_rows_are_independent_of_broadcast_size_limit(
    spark, odd_folder, room, monkeypatch
):
    monkeypatch.setattr(quality, "_BROADCAST_BYTES", room)
    with spark_settings(spark, NO_BROADCAST):
        assert_same_rows(
            audits.orphan_rows(spark, odd_folder),
            run_sql(odd_folder, audits_sql.ORPHAN_ROWS),
        )


def test_cumulative_nps_spans_partitions_when_all_timestamps_tie(spark):
    tables = Tables(
        make_df(spark, FORMS, [{"id": "F"}]),
        make_df(spark, FORM_ITEMS, [{"id": "q", "form": "F"}]),
        make_df(spark, RESPONSES, [{"id": "r", "submitted": ts("2024-01-01")}]),
        spark.range(1, 4001).selectExpr(
            "lpad(id, 4, '0') AS id",
            "inline(array(struct('F' AS form, 'r' AS response, 0 AS sequence, 'q' AS field)))",
            "'number' AS data_type_hint",
            "if(id % 2 = 0, '10', '0') AS answer",
        ),
    )
    with spark_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = (
            nps.compute_daily(tables)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(
        (int(row.answer_id), row.totl_cumulative, row.prom_cumulative, row.total)
        for row in rows
    ) == [(i, i, i // 2, 4000) for i in range(1, 4001)]
    assert len({row.task for row in rows}) > 2


def test_extraction_parses_pages_once_and_uses_python_udf_only_for_keys(
    spark, sample_folder
):
    plan = final_plan(extraction.extract_answers(spark, sample_folder))
    assert plan.count("StructField(landed_at") == 1
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan
    assert "Python" not in final_plan(
        extraction.extract_responses(spark, sample_folder)
    )


def test_small_batch_anti_join_does_not_shuffle_stored_table(spark):
    batch_df = spark.range(2_999_990, 3_000_005)
    new_rows_df = anti_join_stored(batch_df, spark.range(3_000_000))
    plan = final_plan(new_rows_df)
    plan_above_stored_scan = plan[: plan.index("Range (0, 3000000")]
    assert "LeftSemi, BuildRight" in plan_above_stored_scan.rsplit("Exchange", 1)[1]
    assert new_rows_df.count() == 5


def test_join_to_aggregate_splits_skewed_partition(spark, sample_folder):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, -1)")
    )
    with spark_settings(spark, NO_BROADCAST | low_skew_thresholds):
        joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
            F.sum("id"), F.sum("count")
        )
        assert "skew=true" in final_plan(joined_df)


def test_bucketed_responses_and_answers_join_without_a_shuffle(spark, sample_folder):
    warehouse = Warehouse.trial(spark)
    tables = TableFolder(spark, sample_folder).tables()
    warehouse.create(buckets=4)
    warehouse.load(tables.by_name())
    warehouse.replace("answers", warehouse.read("answers"))
    assert len(warehouse.read("answers").inputFiles()) == 4
    with spark_settings(spark, NO_BROADCAST):
        assert "Exchange" not in final_plan(
            nps.get_submitted_numeric_answers(warehouse.tables())
        )
        assert_same_rows(
            warehouse.view("nps"), run_sql(sample_folder, scores_sql.NPS_SUMMARY)
        )
