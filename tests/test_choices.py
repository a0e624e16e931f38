"""Tests for legacy choice answer migration, checked against a brute-force enumeration of label splits."""

import json
import random
from collections import defaultdict

from formlake.operators import choices
from formlake.schemas import ANSWERS
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.merging import migrate_choices
from tests.support import assert_same_rows, make_df, collect_dicts

PARTS = ["a", "A", "a ", "b", "", "é", "e\u0301", '😑"\\\x1f']


def answers(*answer_specs):
    return [
        dict(zip(ANSWERS.columns, (str(i), "F", "r", i, field, type_hint, text)))
        for i, (field, type_hint, text) in enumerate(answer_specs)
    ]


def parse_json_object(text):
    try:
        return parsed if isinstance(parsed := json.loads(text), dict) else None
    except ValueError:
        return None


def enumerate_label_splits(text, labels):
    if text in labels:
        yield [text]
    for label in labels:
        if text.startswith(f"{label}|"):
            yield from (
                [label, *rest]
                for rest in enumerate_label_splits(text[len(label) + 1 :], labels)
            )


def brute_force_choices(rows):
    choice_rows = [
        row
        for row in rows
        if row["data_type_hint"] in ("choice", "choices") and row["answer"] is not None
    ]
    option_ids = defaultdict(lambda: defaultdict(set))
    for row in choice_rows:
        for key, label in (parse_json_object(row["answer"]) or {}).items():
            if key != "other" and isinstance(label, str):
                option_ids[row["field"]][label].add(key)
    for row in (row for row in choice_rows if parse_json_object(row["answer"]) is None):
        label_to_id = {
            label: min(ids)
            for label, ids in option_ids[row["field"]].items()
            if len(ids) == 1
        }
        splits = [
            split
            for split in enumerate_label_splits(row["answer"], label_to_id)
            if len(split) == 1 or row["data_type_hint"] == "choices"
        ]
        text = row["answer"]
        outcome = "ambiguous" if splits else "unknown_label"
        if len(splits) == 1:
            selected = {label_to_id[label]: label for label in splits[0]}
            outcome = "repeated_option"
            if len(selected) == len(splits[0]):
                text = json.dumps(selected, ensure_ascii=False, separators=",:")
                outcome = "converted"
        yield row | {"answer": text, "old_answer": row["answer"], "outcome": outcome}


def test_choice_migration_matches_brute_force_and_is_idempotent(spark):
    rng, answer_specs = random.Random(0), []
    for field in map(str, range(25)):
        parts = rng.sample(PARTS, 3)
        labels = [
            "|".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3]))) for _ in range(6)
        ]
        answer_specs += [
            (field, "choice", json.dumps({rng.choice([*"pqrstuv", "other"]): label}))
            for label in labels
        ]
        for type_hint in rng.choices(
            ["choices", "choices", "choices", "choice", "text"], k=40
        ):
            answer_specs.append(
                (
                    field,
                    type_hint,
                    "|".join(rng.choices(labels + parts, k=rng.randint(1, 3))),
                )
            )
    answer_specs += [
        ("0", "choice", text)
        for text in (None, '{"n":7,"t":true}', "7", "true", '{"p":"a"} x', "[]")
    ]
    rows = answers(*answer_specs)
    expected = list(brute_force_choices(rows))
    assert {row["outcome"] for row in expected} == set(choices.OUTCOMES)

    warehouse = Warehouse.trial(
        spark, {"answers": make_df(spark, ANSWERS, rows).coalesce(2)}
    )
    bookmark = warehouse.bookmark("answers")
    assert_same_rows(migrate_choices(warehouse), expected)
    updates = {
        row["id"]: {"answer": row["answer"]}
        for row in expected
        if row["outcome"] == "converted"
    }
    assert_same_rows(
        warehouse.read("answers"), [row | updates.get(row["id"], {}) for row in rows]
    )
    assert bookmark.added("answers").count() == len(updates)

    version = warehouse.data["answers"].version()
    assert_same_rows(
        migrate_choices(warehouse),
        [row for row in expected if row["id"] not in updates],
    )
    assert warehouse.data["answers"].version() == version


def test_resolves_long_answers_without_enumerating_splits(spark):
    options = {f"id{i}": f"label {i}" for i in range(300)}
    rows = answers(
        ("overlapping", "choices", '{"p":"a","q":"a|a"}'),
        ("overlapping", "choices", "|".join("a" * 2_000)),
        ("overlapping", "choices", "|".join("a" * 2_000 + "b")),
        ("many", "choices", json.dumps(options)),
        ("many", "choices", "|".join(reversed(options.values()))),
    )
    resolved = {
        row["id"]: row
        for row in collect_dicts(
            choices.resolve_legacy_choices(make_df(spark, ANSWERS, rows))
        )
    }
    assert [resolved[answer_id]["outcome"] for answer_id in "124"] == [
        "ambiguous",
        "unknown_label",
        "converted",
    ]
    assert list(json.loads(resolved["4"]["answer"]).items()) == list(
        reversed(options.items())
    )
