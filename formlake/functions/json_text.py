"""Strict, lossless JSON handling on top of ``from_json``.

On its own, ``from_json`` accepts trailing garbage, returns partial results for malformed documents
and reformats the numbers and escape sequences in any value it returns as a string.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Wrapper and sentinel keys, randomized to avoid collisions with keys in the input.
_PAIR, _END, _NUMERAL = (f"k{secrets.token_hex(8)}" for _ in range(3))

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PUNCTUATION = r'[^"\d-]*+'
_PLAIN_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_NEXT_NUMBER = (
    rf"\G({_PUNCTUATION}(?:(?:{_STRING}|{_PLAIN_INTEGER}){_PUNCTUATION})*+)({_NUMBER})"
)
_ESCAPE_OR_TEXT = r"(?s)\\uD[89AB]..\\uD[C-F]..|\\u....|\\.|[^\\]++"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON object.

    ``schema`` must be a struct or map that can hold the end sentinel. The text is parsed as the first
    element of a two-element array. The second element, the sentinel, is reached only if the first ends
    exactly where the text does, so a single pass both validates and parses it.
    """
    wrapped = F.concat(F.lit(f'{{"{_PAIR}":['), text, F.lit(f',{{"{_END}":""}}]}}'))

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.get(parsed[_PAIR], 1)[_END].isNotNull()
        return F.when(parsed["damage"].isNull() & has_sentinel, F.get(parsed[_PAIR], 0))

    return let(
        F.from_json(
            wrapped, f"{_PAIR} array<{schema}>, damage string", _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def parse_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of the DDL ``fields``; null unless it is exactly one valid JSON object."""
    return let(
        _parse_strict(text, f"struct<{fields}, {_END}: string>"),
        lambda parsed: parsed.dropFields(_END),
    )


def parse_members(text: Column) -> Column:
    """Parse ``text`` into a string-to-string map; null unless it is exactly one valid JSON object."""
    return _parse_strict(text, "map<string,string>")


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON object."""
    return _parse_strict(text, f"struct<{_END}: string>").isNotNull()


def is_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value of any type.

    Only a single value parses both as an object member's value and as the contents of an array.
    """
    as_member, as_list = (
        F.concat(F.lit(left), text, F.lit(right))
        for left, right in (('{"":', "}"), ('{"":[', "]}"))
    )
    return is_object(as_member) & is_object(as_list)


def protect_numbers(text: Column) -> Column:
    """Quote numbers that parsing might reformat, such as ``1.50`` or ``1e3``, inside wrapper objects.

    Strings and plain integers are skipped. Invalid JSON stays invalid.
    """
    return F.regexp_replace(text, _UP_TO_NEXT_NUMBER, f'$1{{"{_NUMERAL}":"$2"}}')


def restore_numbers(text: Column) -> Column:
    """Undo :func:`protect_numbers` in a value that ``from_json`` returned as a string."""
    unwrapped = F.regexp_replace(text, rf'\{{"{_NUMERAL}":"([^"]*)"\}}', "$1")
    return F.when(text.contains(_NUMERAL), unwrapped).otherwise(text)


def minimal_escapes(text: Column) -> Column:
    """Normalize escapes in Spark-generated JSON: unescape emoji and use lowercase hex for control characters."""

    def normalize_escape(token: Column) -> Column:
        decoded = F.from_json(
            F.concat(F.lit('["'), token, F.lit('"]')), "array<string>"
        )[0]
        normalized = F.when(F.length(token) == len(r"\uD83D\uDE00"), decoded).otherwise(
            F.lower(token)
        )
        return F.when(token.startswith(r"\u"), normalized).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_OR_TEXT), 0)
    return F.when(
        text.contains(r"\u"), F.array_join(F.transform(tokens, normalize_escape), "")
    ).otherwise(text)


def member_is_string(json_object: Column, key: Column) -> Column:
    """Check whether the member ``key`` of a JSON object has the JSON string type."""
    members = F.from_json(json_object, "map<string,variant>")
    return F.schema_of_variant(F.try_element_at(members, key)).eqNullSafe("STRING")


def members_are_strings(json_object: Column) -> Column:
    """Return a boolean array indicating, in order, whether each member of a JSON object is a string."""
    values = F.map_values(F.from_json(json_object, "map<string,variant>"))
    return F.transform(
        values, lambda value: F.schema_of_variant(value).eqNullSafe("STRING")
    )
