"""Tests for malformed and very large API payloads. All payloads are synthetic, and any corruption is deliberate."""

import json
import random

import pytest

from formlake.operators import flatten, payloads
from formlake.schemas import RESPONSE_PAGES
from tests import brute_force as model
from tests.replies import page, response
from tests.support import assert_same_rows, make_df

ANSWERS = [
    {"field": {"id": "a"}, "type": "number", "number": -0.5},
    {
        "field": {"id": "b"},
        "type": "choices",
        "choices": {"ids": ["x"], "labels": ['é "😑"\n']},
    },
    {"field": {"id": "c"}, "type": "payment", "payment": {"paid": [True, None, 1e-7]}},
]


def make_full_response(index):
    timestamps = ("2024-01-01T10:00:00", "2024-01-01T10:01:00")
    return response(
        f"r{index}",
        *timestamps,
        hidden={"uid": "7"},
        answers=ANSWERS,
        unread={"deep": [[10]]},
    )


@pytest.mark.parametrize(
    "answer", [payloads.ANSWER_TEXT_SCHEMA, payloads.ANSWER_METADATA_SCHEMA]
)
def test_invalid_json_detection_matches_standard_library(spark, answer):
    rng = random.Random(5)
    valid_payload = page(0, make_full_response(1), make_full_response(2))["payload"]
    fuzzed = [valid_payload[:end] for end in range(len(valid_payload) + 1)]
    for _ in range(20_000):
        offset = rng.randrange(len(valid_payload) + 1)
        noise = "".join(rng.choices('{}[]",:\\.-+eE01 \t\x00n/', k=rng.randint(0, 2)))
        fuzzed.append(
            valid_payload[:offset] + noise + valid_payload[offset + rng.randint(0, 2) :]
        )

    pages_df = make_df(
        spark,
        RESPONSE_PAGES,
        [page(i) | {"payload": text} for i, text in enumerate(fuzzed)],
    )
    rejected = (
        payloads.parse_response_pages(pages_df, answer)
        .filter("problem = 'not_json'")
        .select("raw")
        .collect()
    )
    assert {row.raw for row in rejected} == {
        text for text in fuzzed if not isinstance(model.parse_json(text), dict)
    }


def test_schema_mismatch_preserves_raw_payload_for_quarantine(spark):
    invalid_page = page(
        1,
        make_full_response(1),
        make_full_response(2) | {"hidden": ["not", "an", "object"]},
    )
    (row,) = payloads.response_items(
        make_df(spark, RESPONSE_PAGES, [invalid_page])
    ).collect()
    assert (row.item_index, row.problem, row.raw) == (
        -1,
        "error_reply",
        invalid_page["payload"],
    )


def test_flattens_multi_megabyte_page_without_data_loss(spark):
    long_answer = {"field": {"id": "d"}, "type": "text", "text": "1.50 \\ " * 500}
    items = [
        make_full_response(i) | {"answers": [*ANSWERS, long_answer]} for i in range(999)
    ]
    large_page = page(1) | {
        "payload": json.dumps(
            {"items": [*items, make_full_response(999) | {"answers": None}]}, indent=2
        )
    }
    parsed_df = payloads.response_items(
        make_df(spark, RESPONSE_PAGES, [large_page]), payloads.ANSWER_TEXT_SCHEMA
    )
    assert_same_rows(
        flatten.answers(parsed_df), model.answers(model.copies([large_page]))
    )
    assert_same_rows(
        flatten.responses(parsed_df), model.responses(model.copies([large_page]))
    )
