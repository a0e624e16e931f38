"""Boundary-case tests for reports, using small inputs and manually calculated expected values.

All data is synthetic.
"""

import math
from datetime import date, timedelta

import pytest

from formlake.plans import answers, audits, extraction, scores, visits
from formlake.sources.folder import TableFolder
from formlake.warehouse.catalog import Warehouse
from tests.replies import page, response
from tests.support import ts, write_folder

ITEMS = {"q": "nps", "stars": "rating", "pick": "multiple_choice", "uid": "hidden"}


def visit(visit_id, landed, duration_seconds=None, **overrides):
    submitted = (
        None
        if duration_seconds is None
        else ts(landed) + timedelta(seconds=duration_seconds)
    )
    return {
        "id": visit_id,
        "form": "F",
        "landed": ts(landed),
        "submitted": submitted,
    } | overrides


def make_answers(response_id, **values_by_field):
    type_hints = {"q": "number", "stars": "number", "pick": "choices", "uid": "hidden"}
    return [
        {
            "id": f"{response_id}-{field}",
            "form": "F",
            "response": response_id,
            "sequence": position,
            "field": field,
        }
        | {"data_type_hint": type_hints[field], "answer": value}
        for position, (field, value) in enumerate(values_by_field.items())
    ]


def collect_sorted(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def feedback(tmp_path_factory):
    """Tables with a promoter and a detractor on day 1, a passive on day 28, an 8.5 on day 32 and an abandoned visit."""
    return write_folder(
        tmp_path_factory.mktemp("feedback"),
        forms=[{"id": "F", "workspace": "W"}],
        form_items=[
            {"id": name, "form": "F", "position": 0, "name": name, "type": item_type}
            for name, item_type in ITEMS.items()
        ],
        responses=[
            visit("a", "2024-01-01 10:00", 0),
            visit("b", "2024-01-01 23:59", 59),
            visit("c", "2024-01-28 00:00", 0),
            visit("d", "2024-01-31 23:59", 60),
            visit("left", "2024-01-02 10:00"),
        ],
        answers=[
            *make_answers("a", q="9", stars="5", pick='{"x":"Web","y":true}', uid="u1"),
            *make_answers("b", q="6", stars="2", pick='{"x":5,"z":{"k":1}}', uid="u1"),
            *make_answers("c", q="7", stars="2", pick="{}", uid="u1"),
            *make_answers("d", q="8.5", stars=None, uid="U1"),
            *make_answers("left", q="0", uid="u1"),
        ],
    )


def test_trailing_nps_window_spans_exactly_28_days(spark, feedback):
    by_date = {
        row.date: row[3:]
        for row in scores.nps_calendar(spark, feedback)
        .filter("field_id = 'q'")
        .collect()
    }
    assert len(by_date) == 32
    assert by_date[date(2024, 1, 28)] == (1, 0.0, 3, 0.0, 3, 0.0)
    assert by_date[date(2024, 1, 29)] == (0, None, 1, 0.0, 3, 0.0)


def test_nps_daily_view_is_queryable_from_new_session(spark, feedback):
    warehouse = Warehouse.trial(spark, attach=TableFolder(spark, feedback).paths())
    warehouse.define_views()
    query = f"SELECT * FROM {warehouse.full_name('nps_daily')} WHERE form_id = 'F' AND field_name = 'q'"
    daily_df = spark.newSession().sql(query)
    assert collect_sorted(
        daily_df,
        "answer_id",
        "total",
        "nps_ofdate",
        "totl_cumulative",
        "nps_cumulative",
    ) == [
        ("a-q", 2, 0.0, 1, 1.0),
        ("b-q", 2, 0.0, 2, 0.0),
        ("c-q", 1, 0.0, 3, 0.0),
        ("d-q", 1, 0.0, 4, 0.0),
    ]


def test_nps_by_choice_and_hidden_value(spark, feedback):
    by_choice_df = scores.nps_by_choice(spark, feedback).filter("field_id = 'q'")
    assert collect_sorted(by_choice_df, "option_id", "total", "nps") == [
        ("x", 2, 0.0),
        ("y", 1, 1.0),
        ("z", 1, -1.0),
    ]
    by_value_df = scores.nps_by_hidden_value(spark, feedback).filter("field_id = 'q'")
    count_columns = ("detractors", "passives", "promoters", "total")
    assert collect_sorted(by_value_df, "hidden_value", *count_columns) == [
        ("U1", 0, 0, 0, 1),
        ("u1", 1, 1, 1, 3),
    ]


def test_choice_distribution_ignores_non_string_labels(spark, feedback):
    actual = collect_sorted(
        answers.choice_distribution(spark, feedback), "option_id", "label", "share"
    )
    assert actual == [("x", "Web", 2 / 3), ("y", None, 1 / 3), ("z", None, 1 / 3)]


def test_nps_bucket_transitions_use_consecutive_answers_per_respondent(spark, feedback):
    transitions = collect_sorted(
        scores.nps_bucket_moves(spark, feedback).drop("form_id"), "*"
    )
    assert transitions == [
        ("q", "detractor", "passive", 1, 1),
        ("q", "promoter", "detractor", 1, 1),
        ("stars", "detractor", "detractor", 2, 1),
    ]


def test_rollup_groups_by_submission_month_and_excludes_ratings(spark, feedback):
    assert collect_sorted(
        scores.nps_workspace_rollup(spark, feedback),
        "scope",
        "scope_id",
        "month",
        "total",
    ) == [
        (*scope, date(2024, month, 1), total)
        for scope in (("all", ""), ("form", "F"), ("workspace", "W"))
        for month, total in ((1, 3), (2, 1))
    ]


def test_correlation_uses_only_responses_with_both_scores(spark, feedback):
    # Deviations are (5, -4, -1) / 3 and (2, -1, -1): their products sum to 5, their squares to 14 / 3 and 6.
    expected = [("q", "stars", 3, pytest.approx(5 / math.sqrt(28)))]
    assert (
        collect_sorted(
            scores.score_correlations(spark, feedback),
            "field_a",
            "field_b",
            "pairs",
            "correlation",
        )
        == expected
    )


def test_answer_rates_count_submitted_non_null_answers(spark, feedback):
    assert collect_sorted(
        answers.item_answer_rates(spark, feedback),
        "id",
        "answer_count",
        "submissions",
        "rate",
    ) == [
        ("pick", 3, 4, 0.75),
        ("q", 5, 4, 1.0),
        ("stars", 4, 4, 0.75),
        ("uid", 5, 4, 1.0),
    ]


def test_gap_of_exactly_1800_seconds_does_not_split_session(spark, tmp_path):
    times = {"a": "23:45:00", "b": "23:15:00", "c": "22:44:59", "d": "22:44:59"}
    rows = [
        visit(name, f"2024-01-01 {time}", ip_address="n")
        for name, time in times.items()
    ]
    rows += [
        visit("e", "2024-01-02 00:15", 5, ip_address="n"),
        visit("x", "2024-01-01"),
        visit("y", "2024-01-01"),
    ]
    sessions_df = visits.visit_sessions(spark, write_folder(tmp_path, responses=rows))
    expected = [("b", 3, 1), ("c", 2, 0), ("x", 1, 0), ("y", 1, 0)]
    assert (
        collect_sorted(sessions_df, "session_id", "landings", "submissions") == expected
    )


def test_median_of_even_count_averages_middle_two_values(spark, tmp_path):
    referers = [
        "https://A.example/x",
        "http://a.example:80",
        "a://a.example?q=://b",
        "https://a.example#",
    ]
    times = [(1, -10), (1, 30), (2, 41), (3, 109)]
    rows = [
        visit(url, f"2024-01-0{day}", seconds, referer=url)
        for url, (day, seconds) in zip(referers, times)
    ]
    folder = write_folder(
        tmp_path, responses=[*rows, visit("left", "2024-01-04", referer="a.example")]
    )
    by_host = collect_sorted(
        visits.conversion_by_referer(spark, folder),
        "host",
        "landings",
        "rate",
        "median_seconds",
    )
    assert by_host == [("", 1, 0.0, None), ("a.example", 4, 1.0, 35.5)]
    # The daily completion times are 10, 41, 109 and 0 seconds.
    expected_stddev = pytest.approx(math.sqrt((30**2 + 1**2 + 69**2 + 40**2) / 3))
    assert visits.completion_time_stats(spark, folder).collect() == [
        ("F", 4, 40.0, 25.5, expected_stddev)
    ]


def test_duplicate_submissions_match_on_network_and_visible_answers(spark, tmp_path):
    networks = {"z": "n", "a": "n", "b": "n", "other": "m", "differs": "n"}
    rows = [
        visit(name, "2024-01-01", 0 if name == "z" else 90, ip_address=networks[name])
        for name in networks
    ]
    answer_rows = [
        *make_answers("z", q="9", stars=None),
        *make_answers("differs", q="9"),
    ]
    answer_rows += [
        row
        for name in ("a", "b", "other")
        for row in make_answers(name, stars=None, uid=name, q="9")
    ]
    duplicates_df = visits.repeated_submissions(
        spark, write_folder(tmp_path, responses=rows, answers=answer_rows)
    )
    assert collect_sorted(duplicates_df, "id", "original_id", "seconds_after") == [
        ("a", "z", 90),
        ("b", "z", 90),
    ]


def test_submission_at_sync_timestamp_is_assigned_to_that_run(spark, tmp_path):
    log = [
        {"id": run_id, "timestamp": ts(f"2024-01-01 {hour}:00")}
        for run_id, hour in ((1, 10), (3, 11), (2, 11))
    ]
    rows = [
        visit(str(seconds), "2024-01-01 10:00", seconds)
        for seconds in (0, 1, 3600, 3601)
    ]
    delays_df = audits.sync_delay(
        spark, write_folder(tmp_path, sync_log=log, responses=rows)
    )
    assert collect_sorted(
        delays_df, "run_id", "gap_seconds", "submissions", "avg_wait", "max_wait"
    ) == [
        (1, None, 1, 0.0, 0),
        (2, 3600, 2, 1799.5, 3599),
    ]


def test_response_is_late_only_if_strictly_before_cursor(spark, tmp_path):
    stored_responses = [
        visit("busy", "2024-01-05", 0),
        visit("quiet", "2024-01-02", 0, form="F1"),
    ]
    times = {
        "on": "05T00:00:00",
        "just": "04T23:59:59",
        "long": "01T00:00:00",
        "quiet": "02T00:00:00",
    }
    pages = [
        page(
            1,
            *(
                response(name, f"2024-01-{time}", f"2024-01-{time}")
                for name, time in times.items()
            ),
        )
    ]
    late_df = audits.late_responses(
        spark, write_folder(tmp_path, responses=stored_responses, response_pages=pages)
    )
    assert collect_sorted(late_df, "id", "caught_per_form") == [
        ("just", True),
        ("long", False),
    ]


def test_payload_key_is_reported_absent_before_first_appearance(spark, tmp_path):
    duplicate_page = page(2, {"new": None}, {"new": [], "old": 1}, fetched="2024-02-02")
    pages = [page(1, {"old": 1}, fetched="2024-02-01"), duplicate_page, duplicate_page]
    drift_df = extraction.payload_key_drift(
        spark, write_folder(tmp_path, response_pages=pages)
    )
    assert collect_sorted(
        drift_df, "fetch_date", "key_name", "with_value", "with_null", "absent"
    ) == [
        (date(2024, 2, 1), "new", 0, 0, 1),
        (date(2024, 2, 1), "old", 1, 0, 0),
        (date(2024, 2, 2), "new", 1, 1, 0),
        (date(2024, 2, 2), "old", 1, 0, 1),
    ]
