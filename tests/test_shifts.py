"""Tests for multiple-testing correction and NPS shift detection, using hand-computed expected values."""

import pytest

from formlake.operators.shifts import with_q_values
from formlake.plans import scores
from formlake.session import create_small_dataframe
from tests.support import ts, spark_settings, write_folder


def test_q_values_are_computed_across_partitions_and_equal_for_ties(spark):
    expected = {
        0.001: 0.008,
        0.02: 0.042,
        0.021: 0.042,
        0.3: 0.48,
        0.5: 0.6,
        0.55: 0.6,
        0.6: 0.6,
        None: None,
    }
    p_values_df = create_small_dataframe(
        spark, [(p_value,) for p_value in (*expected, 0.02, None)], "p_value double"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_q_values(p_values_df).collect()
    assert len(actual) == 10 and dict(actual) == pytest.approx(expected)


def test_flags_nps_drop_as_shift_and_skips_months_with_identical_scores(
    spark, tmp_path
):
    answer = {"form": "F", "field": "q", "data_type_hint": "number"}
    folder = write_folder(
        tmp_path,
        forms=[{"id": "F"}],
        form_items=[{"id": "q", "form": "F", "type": "nps"}],
        responses=[
            {"id": month, "submitted": ts(f"2024-0{month}-01")} for month in "123"
        ],
        answers=[
            answer | {"response": month, "answer": value}
            for month, value in zip("123", "990")
        ]
        * 20,
    )
    assert [
        row[3:] for row in scores.nps_shifts(spark, folder).sort("month").collect()
    ] == [
        (20, 1.0, 0, None, None, None, False),
        (20, 1.0, 20, 1.0, None, None, False),
        (20, -1.0, 40, 1.0, 0.0, 0.0, True),
    ]
