"""Serialize answer values to their stored string representation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from formlake.functions.json_text import (
    let,
    member_is_string,
    minimal_escapes,
    restore_numbers,
)

ChoiceEncoding = Callable[[Column], Column]

CHOICE_TYPES = ("choice", "choices")

_CHOICE_FIELDS = (
    "id string, label string, ids array<string>, labels array<string>, other string"
)


def parse_selection(answer_type: Column, value: Column) -> Column:
    """Parse single- or multiple-choice JSON into a struct of ``ids``, ``labels`` and ``other``."""

    def normalize(choice: Column) -> Column:
        def to_array(scalar_field: str, array_field: str) -> Column:
            values = F.coalesce(choice[array_field], F.array())
            return (
                F.when(answer_type == "choice", F.array(choice[scalar_field]))
                .otherwise(values)
                .alias(array_field)
            )

        return F.struct(
            to_array("id", "ids"),
            to_array("label", "labels"),
            choice["other"].alias("other"),
        )

    return let(F.from_json(value, _CHOICE_FIELDS), normalize)


def choices_as_json(picked: Column) -> Column:
    """Serialize a :func:`parse_selection` result as compact JSON mapping option id to label, with ``other`` last.

    Unpaired ids and labels are dropped. A duplicate id keeps its first position and its last
    label.
    """

    def make_entry(key: Column, label: Column) -> Column:
        return F.struct(key.alias("key"), label.alias("label"))

    def serialize(entries: Column) -> Column:
        keys = F.array_distinct(entries["key"])
        labels = F.transform(
            keys,
            lambda key: F.element_at(
                F.filter(entries, lambda entry: entry["key"] == key), -1
            )["label"],
        )
        return F.to_json(F.map_from_arrays(keys, labels))

    option_entries = F.zip_with(picked["ids"], picked["labels"], make_entry)
    entries = F.concat(
        option_entries, F.array(make_entry(F.lit("other"), picked["other"]))
    )
    valid_entries = F.filter(
        entries, lambda entry: entry["key"].isNotNull() & entry["label"].isNotNull()
    )
    return let(let(valid_entries, serialize), minimal_escapes)


def choices_as_labels(picked: Column) -> Column:
    """Join the labels of a :func:`parse_selection` result, followed by its free text, with ``|``."""
    return F.concat_ws("|", picked["labels"], picked["other"])


def format_plain_value(
    answer_json: Column, answer_type: Column, value: Column
) -> Column:
    """Format a non-choice answer as a string; ``value`` is the ``answer_type`` member of ``answer_json``.

    Strings are unchanged and numbers keep their original formatting. Booleans become ``True`` or ``False``,
    a missing value becomes ``None``, and objects and arrays become compact JSON. ``answer_json`` is
    re-parsed only for the few ambiguous values that could be either a string or another type.
    """
    looks_boolean = value.isin("true", "false")
    is_ambiguous = looks_boolean | value.startswith("{") | value.startswith("[")
    return (
        F.when(value.isNull(), "None")
        .when(~is_ambiguous, value)
        .when(member_is_string(answer_json, answer_type), value)
        .when(value == "true", "True")
        .when(value == "false", "False")
        .otherwise(let(restore_numbers(value), minimal_escapes))
    )
