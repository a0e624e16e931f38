"""Tests for secret scanning against reference regexes, and for guess costs against exhaustive segmentation.

All credentials in this file are fake test data.
"""

import base64
import math
import random
import re
import tracemalloc
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlake.llm.guess_cost import GuessCostEstimator, brute_force_cost
from formlake.llm.repetitions import find_repetitions
from formlake.llm.secret_scan import SecretScanner
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, collect_by_id, documents

SCANNER = SecretScanner()
FRAGMENTS = [
    "PassWord",
    "ſecret",
    "api_key",
    "token",
    "AKIA",
    "0123456789",
    "abcdef",
    "é😑",
    "Z#",
    *"=: \"'\n",
]
PASSWORD_PARTS = ["admin", "L0ve", "1999", "asdf", "abc", "aa", "7", "%", "é"]


def reference_format_matches(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_format_matches_are_always_reported(text):
    (findings,) = SCANNER._scan([text.encode()])
    assert [
        finding[:3] for finding in findings if finding.kind != "password"
    ] == reference_format_matches(text)


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("DB_PWD = 'k9#Vq!x2 Lm'", "k9#Vq!x2 Lm"),
        ("password=Tr0ub4&dor!x;", "Tr0ub4&dor!x"),
        ("see postgres://app:zK8$wq3p@db.example/x", "zK8$wq3p"),
        ("run --passphrase g7Hq-mw2z now", "g7Hq-mw2z"),
        ("The password is xv7!Rk2q.", "xv7!Rk2q"),
        ("The password is notoriously long.", None),
        ("pwd: YourPasswordHere", None),
        ("pwd: ****************", None),
        ("pwd: qwerty123", None),
        ("pwd = ${VAULT_ENTRY_7}", None),
        ("pwd = os.environ['X']", None),
        ("compass: xv7!Rk2q", None),
        ("token=c1f6c02f845bf3", None),
    ],
)
def test_only_hard_to_guess_values_are_reported_as_passwords(text, value):
    (findings,) = SCANNER._scan([text.encode()])
    assert [
        text[finding.start : finding.end]
        for finding in findings
        if finding.kind == "password"
    ] == ([value] if value else [])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("P@ssw0rd1987-06-15", ["word", "date"]),
        ("zxcvbnmxyxyxyxy", ["keyboard", "repeat"]),
        ("dragonq7#kmnopqr", ["word", "brute_force", "sequence"]),
        ("", []),
    ],
)
def test_segments_value_into_patterns(value, kinds):
    assert [
        segment.kind for segment in GuessCostEstimator().cheapest(value)[1]
    ] == kinds


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_PARTS), min_size=1, max_size=6).map("".join))
def test_segmentation_has_minimum_cost(value):
    patterns = list(GuessCostEstimator().patterns(value))
    split_cost = math.log10(6)

    @cache
    def min_cost_from(start):
        steps = [
            (segment.end, segment.cost)
            for segment in patterns
            if segment.start == start
        ]
        steps += [
            (end, (end - start) * brute_force_cost(value))
            for end in range(start + 1, len(value) + 1)
        ]
        return min(
            (cost + split_cost + min_cost_from(end) for end, cost in steps),
            default=-split_cost,
        )

    cost, segments = GuessCostEstimator().cheapest(value)
    assert cost == pytest.approx(min_cost_from(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.text("ab😑", max_size=7), st.integers(1, 4)), max_size=4))
def test_repetitions_match_brute_force(parts):
    text = "".join(unit * count for unit, count in parts)
    expected = {}
    for period in range(1, len(text)):
        match_mask = "".join(
            "+" if left == right else " " for left, right in zip(text, text[period:])
        )
        for run in re.finditer(rf"\+{{{period},}}", match_mask):
            expected.setdefault((run.start(), run.end() + period), period)
    assert sorted(find_repetitions(text)) == sorted(
        (*span, period) for span, period in expected.items()
    )


@pytest.mark.parametrize("length", [16, 17, 5_000])
def test_repetition_cost_is_unit_cost_plus_log_repeat_count(length):
    unit = base64.b64encode(random.Random(0).randbytes(length)).decode()[:length]
    assert GuessCostEstimator().cheapest(unit * 4)[0] == pytest.approx(
        GuessCostEstimator().cheapest(unit)[0] + math.log10(4)
    )


@pytest.mark.parametrize(
    "content",
    [random.Random(0).randbytes(120_000), (bytes(60_000) + b"\1") * 2],
    ids=len,
)
def test_long_value_peak_memory_is_under_50_bytes_per_character(content):
    text = "token=" + base64.b64encode(content).decode()
    tracemalloc.start()
    first, *_ = SCANNER.find(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert first[:3] == ("assign", 0, len(text)) and peak < 50 * len(text)


def test_whole_texts_are_scanned_and_redacted(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} 😑 token={'ab12' * 5_000} end"),
        (2, "password=Tr0ub4&dor!x; ok"),
    ]
    columns = SCANNER.findings("text").alias("found"), SCANNER.redacted("text").alias(
        "clean"
    )
    actual = collect_by_id(documents(spark, rows).select("doc_id", *columns))
    assert all(
        (actual[row[0]].found, actual[row[0]].clean) == ([], row[1])
        for row in EDGE_CASE_ROWS
    )
    assert [finding[:2] for finding in actual[1].found] == [
        ("assign", len(LONG_TEXT) + 3),
        ("hex", len(LONG_TEXT) + 9),
    ]
    assert (actual[1].clean, actual[2].clean) == (
        f"{LONG_TEXT} 😑 [SECRET] end",
        "[SECRET]; ok",
    )
