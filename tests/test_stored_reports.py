"""Tests for the materialized NPS series and the report built on stored views, using hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from formlake.plans import maintenance
from formlake.schemas import ANSWERS, FORMS, RESPONSES
from formlake.sources.folder import TableFolder
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.nps_series import NPS_SERIES, refresh_series, store_series
from tests.support import assert_same_rows, ts, make_df, collect_dicts, write_folder


def score(answer_id, form, response, value, field="q"):
    row = {
        "id": answer_id,
        "form": form,
        "response": response,
        "sequence": 0,
        "field": form + field,
    }
    return row | {"data_type_hint": "number", "answer": str(value)}


def make_submission(response_id, day):
    return {"id": response_id, "form": "A", "submitted": ts(f"2024-01-0{day}")}


def test_refresh_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    answers = [
        score(f"{form}{day}", form, f"r{day}", 10)
        for form in "ABCDE"
        for day in (1, 3, 5)
    ]
    folder = write_folder(
        tmp_path,
        forms=[{"id": form} for form in "ABCDE"],
        form_items=[
            {"id": f"{form}q", "form": form, "name": "nps"} for form in "ABCDE"
        ],
        responses=[make_submission(f"r{day}", day) for day in (1, 3, 5)],
        answers=[*answers, score("waited", "B", "r7", 8)],
    )
    warehouse = Warehouse.trial(spark, attach=TableFolder(spark, folder).paths())
    store_series(warehouse, parts=1_000)

    def get_files_by_form():
        return dict(
            warehouse.read(NPS_SERIES).select("form_id", F.input_file_name()).collect()
        )

    files_before = get_files_by_form()
    warehouse.append("answers", make_df(spark, ANSWERS, [score("late", "A", "r3", 0)]))
    warehouse.append("responses", make_df(spark, RESPONSES, [make_submission("r7", 7)]))
    text_answers = [
        row | {"data_type_hint": "text"} for row in answers if row["form"] == "C"
    ]
    warehouse.data["answers"].append(
        make_df(spark, ANSWERS, text_answers), is_edit=F.lit(True)
    )
    warehouse.data["forms"].append(
        make_df(spark, FORMS, [{"id": "D", "title": "Renamed"}]), is_edit=F.lit(True)
    )

    def failing_sql(statement, original_sql=spark.sql):
        if "PARTITION (part" in statement:
            raise OSError("killed")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(spark, "sql", failing_sql)
        refresh_series(warehouse)
    assert get_files_by_form() == files_before
    orphan_files = warehouse.unused_files(NPS_SERIES)

    changes_df = refresh_series(warehouse).drop("form_id", "field_name", "date")
    assert sorted(map(tuple, changes_df.collect())) == [
        ("A3", "updated", 1.0, 0.0, 2, 2, 1.0, 1.0),
        ("A5", "updated", 1.0, 1.0, 3, 4, 1.0, 0.5),
        *(
            (f"C{2 * total - 1}", "deleted", 1.0, None, total, None, 1.0, None)
            for total in (1, 2, 3)
        ),
        ("late", "inserted", None, 0.0, None, 3, None, 1 / 3),
        ("waited", "inserted", None, 0.0, None, 4, None, 0.75),
    ]
    files_after = get_files_by_form()
    assert {
        form for form in files_before if files_before[form] == files_after.get(form)
    } == {"E"}
    warehouse.define_views(["nps_daily"])
    recomputed_df = warehouse.view("nps_daily")
    assert_same_rows(
        warehouse.read(NPS_SERIES).select(*recomputed_df.columns),
        collect_dicts(recomputed_df),
    )
    assert refresh_series(warehouse).isEmpty() and get_files_by_form() == files_after
    assert warehouse.unused_files(NPS_SERIES) == orphan_files and len(orphan_files) == 3


def test_new_session_reads_staged_rows_and_breaks_ties_by_total_and_id(spark, tmp_path):
    # All three items share a name and are answered on the last day. In total, x and y have two answers and z has one.
    folder = write_folder(
        tmp_path,
        forms=[{"id": "A"}],
        form_items=[{"id": f"A{field}", "form": "A", "name": "nps"} for field in "xyz"],
        responses=[make_submission("r1", 1)],
        answers=[score("1", "A", "r1", 0, "x"), score("2", "A", "r1", 7, "y")],
        staged_responses=[make_submission("r2", 2) | {"load_seq": 1}],
        staged_answers=[
            score(answer_id, "A", "r2", value, field) | {"load_seq": value}
            for answer_id, value, field in (
                ("Z", 0, "x"),
                ("a", 10, "y"),
                ("z", 8, "z"),
            )
        ],
        tracked_fields=[
            {"form_id": "A", "field_name": name} for name in ("nps", "nps", "NPS", None)
        ],
    )
    assert sorted(
        map(tuple, maintenance.report_from_stored_views(spark, folder).collect())
    ) == [
        ("A", "NPS", 0, 0, 0, None, None, None, None),
        ("A", "nps", 5, 5, 5, -0.2, ts("2024-01-02"), 1.0, 0.5),
    ]
