"""End-to-end tests from API payloads to reports for one small form, using hand-computed expected values."""

import json

import pytest

from formlake.operators import answers, conversion, flatten, nps
from formlake.schemas import Tables
from formlake.scratch import Scratch
from formlake.sources.folder import TableFolder
from tests.replies import make_account_replies, page, response
from tests.support import write_folder

# The form and its responses are synthetic test data.
DEFINITION = {
    "workspace": {"href": "https://api.example/workspaces/xxWKSP01"},
    "hidden": ["utm_source", "uid"],
    "fields": [
        {
            "id": "fNps",
            "ref": "nps",
            "type": "opinion_scale",
            "properties": {"description": "0 to 10"},
        },
        {
            "id": "fGroup",
            "ref": "details",
            "type": "group",
            "properties": {
                "fields": [
                    {"id": "fChannel", "ref": "channel"},
                    {
                        "id": "fInner",
                        "ref": "inner",
                        "properties": {"fields": [{"id": "fTooDeep"}]},
                    },
                ]
            },
        },
        {"id": "fFeatures", "ref": "features"},
        {"id": "fCall", "ref": "contact"},
    ],
}
FULL_ANSWERS = [
    {"field": {"id": "fNps"}, "type": "number", "number": 10},
    {
        "field": {"id": "fChannel"},
        "type": "choice",
        "choice": {"id": "c1", "label": "Web"},
    },
    {
        "field": {"id": "fFeatures"},
        "type": "choices",
        "choices": {
            "ids": ["f2", "f1", "f2", "f9"],
            "labels": ["Old", "Speed", "Preço"],
            "other": "API 😑",
        },
    },
    {"type": "text", "text": "an answer without a field"},
    {"field": {"id": "fCall"}, "type": "boolean", "boolean": True},
]
RESPONSES = [
    response(
        "r1",
        "2024-01-01T10:00:00",
        "2024-01-01T10:01:00",
        hidden={"uid": "7"},
        answers=FULL_ANSWERS,
    ),
    response("r2", "2024-01-01T11:00:00", "2024-01-01T11:02:00", 6),
    response("r3", "2024-01-01T23:59:30", "2024-01-02T00:00:30", 8),
    response("r4", "2024-01-02T00:00:00", "2024-01-02T00:00:30", 9),
    response(
        "r5",
        "2024-01-02T22:00:00",
        "2024-01-02T22:05:00",
        hidden={"uid": None},
        answers=None,
    ),
    response("r6", "2024-01-17T08:00:00"),
    response("r7", "2024-01-02T12:00:00", "2024-01-02T12:01:30"),
    response("r8", "2024-01-02T13:00:00", "2024-01-02T13:01:00", answers=[]),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    replies = make_account_replies(forms=["F1"]) | {
        "response_pages": [page(1, *RESPONSES)]
    }
    replies["form_definitions"][0]["payload"] = json.dumps(DEFINITION)
    extracted = flatten.extract(
        TableFolder(
            spark, write_folder(tmp_path_factory.mktemp("form"), **replies)
        ).replies()
    )
    return Tables(**Scratch(spark, "test").keep_all(extracted.by_name()))


def collect_ordered(df, order_by, *columns):
    return [tuple(row) for row in df.orderBy(order_by).select(*columns).collect()]


def test_items_are_flattened_one_level_with_hidden_fields_first(tables):
    assert collect_ordered(tables.forms, "id", "workspace") == [("WKSP01",)]
    assert collect_ordered(
        tables.form_items, "position", "position", "name", "parent_name"
    ) == [
        (0, "utm_source", None),
        (1, "uid", None),
        (2, "nps", None),
        (3, "details", None),
        (4, "channel", "details"),
        (5, "inner", "details"),
        (6, "features", None),
        (7, "contact", None),
    ]


def test_only_null_answers_clear_submitted_timestamp(tables):
    assert collect_ordered(
        tables.responses.filter("submitted IS NULL"), "id", "id"
    ) == [("r5",), ("r6",)]


def test_answers_are_numbered_and_serialized_to_strings(tables):
    assert collect_ordered(
        tables.answers.filter("response = 'r1'"), "sequence", "sequence", "answer"
    ) == [
        (0, "7"),
        (1, "10"),
        (2, '{"c1":"Web"}'),
        (3, '{"f2":"Preço","f1":"Speed","other":"API 😑"}'),
        (5, "True"),
    ]


def test_super_answers_retains_responses_without_answers(tables):
    wide_df = answers.super_answers(tables)
    assert (tables.answers.count(), wide_df.count()) == (9, 12)
    assert collect_ordered(
        wide_df.filter("id IS NULL"), "response_id", "response_id"
    ) == [("r6",), ("r7",), ("r8",)]


def test_nps_summary_and_daily_scores(tables):
    (summary,) = nps.compute_summary(tables).collect()
    assert (summary.detractors, summary.passives, summary.promoters, summary.nps) == (
        1,
        1,
        2,
        0.25,
    )
    assert (summary.average, summary.std_deviation) == pytest.approx((8.25, 1.479020))
    assert collect_ordered(
        nps.compute_daily(tables),
        "totl_cumulative",
        "nps_ofdate",
        "total",
        "nps_cumulative",
    ) == [
        (0.0, 2, 1.0),
        (0.0, 2, 0.0),
        (0.5, 2, 0.0),
        (0.5, 2, 0.25),
    ]


@pytest.mark.parametrize(
    ("exact", "week_when_all_left"), [(False, (0, 0, 0.0)), (True, (0, 1, None))]
)
def test_weekly_conversion(tables, exact, week_when_all_left):
    weekly_df = conversion.weekly(conversion.daily(tables.responses, exact))
    expected = [(3, 0, 80.0), (3, 1, 60.0), (0, 0, None), week_when_all_left]
    assert (
        collect_ordered(weekly_df, "date", "submissions", "abandoned", "avg_time")
        == expected
    )


def test_conversion_summary(tables):
    summary_df = conversion.form_summary(
        conversion.daily(tables.responses), tables.forms
    )
    assert collect_ordered(
        summary_df, "form", "percent_label", "time_label", "caption"
    ) == [("75.00%", "00m46s", "«F1» Feedback")]
