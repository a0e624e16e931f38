"""Example-based and property-based tests for column expressions."""

import hashlib
import json
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formlake.functions import json_text, keys, labels, times, values
from formlake.session import create_small_dataframe
from tests import brute_force as model
from tests.support import ts

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = create_small_dataframe(
        spark, [[value] for value in inputs], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_keys_match_known_test_vectors(spark):
    long_keys = {
        "FormA1hiddenuid": "x4I4FW|YBh;h~hC${4HrW4xh_",
        None: None,
        "ç😑": ">XzQw1&3IlQ<W9|TuPwQBB|0d",
    }
    check(spark, keys.long_key, long_keys)
    check(spark, keys.short_key, {"FormA1r1fldNps": "8acd629c63", "": "46b9dd2b0b"})
    check(spark, keys.long_key, {None: None})


@few_examples
@given(st.lists(st.none() | st.text(), min_size=30))
def test_keys_match_standard_library(spark, texts):
    assert evaluate(spark, keys.long_key, texts) == [
        None if text is None else model.key(text) for text in texts
    ]


def test_key_algorithm_and_encoding_are_configurable(spark):
    check(
        spark,
        lambda text: keys.digest_key(text, 8, "hex", "sha256"),
        {"a": hashlib.sha256(b"a").hexdigest()[:16]},
    )
    for invalid_options in (
        {"size": 5},
        {"encoding": "base2"},
        {"size": 40, "algorithm": "sha256"},
    ):
        with pytest.raises(ValueError):
            keys.digest_key(F.col("value"), **invalid_options)


def test_fingerprints_distinguish_null_positions(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None), ("", "")]
    assert (
        create_small_dataframe(spark, pairs, "x string, y string")
        .select(keys.fingerprint("x", "y"))
        .distinct()
        .count()
        == 6
    )


def test_accepts_only_a_single_well_formed_json_object(spark):
    valid = ["{}", ' {"a": [1.5, {"b": null}]}\n', '{"a":"\\u00e9\\\\"}']
    # Synthetic, deliberately invalid inputs.
    invalid = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[{}]",
        "{",
        "{}}",
        "{} x",
        "{}{}",
        "{},{}",
        '{}],"pair":[{}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":[1,]}',
        '{"a":01}',
        '{"a":1.}',
        "{1.5:2}",
        '{"a":"\t"}',
        '{"a":"\\q"}',
        '{"a":tru}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, json_text.is_object, cases)
    check(spark, lambda text: json_text.parse_members(text).isNotNull(), cases)
    check(
        spark, lambda text: json_text.is_object(json_text.protect_numbers(text)), cases
    )


def handed_back(document):
    value = json_text.parse_object(json_text.protect_numbers(document), "v: string")[
        "v"
    ]
    return json_text.minimal_escapes(json_text.restore_numbers(value))


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)


@few_examples
@given(st.lists(json_values, min_size=15, max_size=25))
def test_nested_values_round_trip_as_compact_json(spark, nested):
    documents = [json.dumps({"v": [value]}, indent=1) for value in nested]
    expected = [
        json.dumps([value], ensure_ascii=False, separators=(",", ":"))
        for value in nested
    ]
    assert evaluate(spark, handed_back, documents) == expected


def test_multi_megabyte_json_round_trips_escapes_and_numbers(spark):
    value = (
        "["
        + json.dumps('\\"1.50\n' * 200_000)
        + ",7" * 200_000
        + ",1.50" * 20_000
        + "]"
    )
    assert evaluate(spark, handed_back, [f'{{"v":{value}}}']) == [value]


def test_timestamp_parsing_drops_offsets_and_returns_null_for_invalid_input(spark):
    valid = {
        "2024-01-02T22:00:00-03:00": ts("2024-01-02 22:00"),
        "2024-03-10T02:30:00Z": ts("2024-03-10 02:30"),
        "2024-01-02T22:00:00,5+0530": ts("2024-01-02 22:00:00.5"),
        "2024-01-02T22:00Z": ts("2024-01-02 22:00"),
        "20240318T101500Z": ts("2024-03-18 10:15"),
        "20240318T1015-0300": ts("2024-03-18 10:15"),
        "2024-03-18T10Z": ts("2024-03-18 10:00"),
        "0001-01-01T00:00:00Z": ts("0001-01-01"),
    }
    invalid = [
        "",
        "now",
        "2024",
        "2024-02-30T00:00:00Z",
        "2024-01-02T25:00:00Z",
        "2024-01-02T22:00:00Z!",
        None,
    ]
    check(spark, times.wall_clock_time, valid | dict.fromkeys(invalid))


def test_weeks_end_on_monday(spark):
    cases = {
        "2024-01-01": "2024-01-01",
        "2024-01-02": "2024-01-08",
        "2024-01-07": "2024-01-08",
    }
    check(
        spark,
        times.closing_monday,
        {ts(day).date(): ts(monday).date() for day, monday in cases.items()},
        "date",
    )


def test_number_parsing_accepts_only_decimal_literals(spark):
    valid = {" 9 ": 9.0, "1e1": 10.0, "-.5": -0.5, "7.": 7.0}
    check(
        spark,
        values.as_number,
        valid | dict.fromkeys(["", "nan", "Infinity", "9d", "0x9", "9,5", "9\n", "."]),
    )


def test_duration_labels(spark):
    cases = {
        0.0: "00m00s",
        125.9: "02m05s",
        59.9999999: "01m00s",
        7800.0: "130m00s",
        -0.5: None,
        None: None,
    }
    check(spark, labels.duration_label, cases, "double")


def test_percent_labels_round_half_to_even(spark):
    def format_percent(numerator):
        return f"{(Decimal(100 * numerator) / 4000).quantize(Decimal('0.01'), ROUND_HALF_EVEN)}%"

    cases = {numerator: format_percent(numerator) for numerator in range(4001)}
    check(
        spark,
        lambda numerator: labels.percent_label(numerator, F.lit(4000)),
        cases,
        "bigint",
    )
