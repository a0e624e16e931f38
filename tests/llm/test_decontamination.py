"""Tests for benchmark matching against a reference edit distance, and for index recall."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlake.llm import cgk, decontamination
from formlake.llm.batches import splitmix64
from formlake.llm.decontamination import BenchmarkIndex, MatchTolerance
from formlake.scratch import Scratch
from formlake.session import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
    return row[-1]


def edited(item, n_edits, rng):
    item = list(item)
    for _ in range(n_edits):
        position = rng.randrange(len(item))
        item[position : position + 1] = rng.choice(
            [[], ["other"], ["extra", item[position]]]
        )
    return item


def test_index_meets_target_recall_at_max_edit_distance():
    rng = random.Random(0)
    tolerance = MatchTolerance()
    items = [words(f"item {item_id}", 7 + item_id % 70) for item_id in range(400)]
    index = BenchmarkIndex(
        [(item_id, " ".join(item).encode()) for item_id, item in enumerate(items)],
        tolerance,
    )
    passages = [
        " ".join(edited(item, tolerance.edits(len(item)), rng)) for item in items
    ]
    texts = [
        f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 4)}"
        for n, passage in enumerate(passages)
    ]
    results = index.search([text.encode() for text in texts]).to_pylist()
    assert sum(map(bool, results)) >= tolerance.recall * len(items)
    for i, (text, matches) in enumerate(zip(texts, results)):
        for start, item_id, end, edits, _ in map(dict.values, matches):
            assert item_id == i
            assert (
                edit_distance(items[i], text[start:end].split())
                == edits
                <= tolerance.edits(len(items[i]))
            )
    assert not any(
        index.search([" ".join(item[::-1]).encode() for item in items]).to_pylist()
    )


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance between ``item`` and any contiguous span of ``text``."""
    row = [0] * (len(text) + 1)
    for i, item_token in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (item_token != text_token),
                )
            )
    return min(row)


def hits(items, texts, tolerance=MatchTolerance()):
    index = BenchmarkIndex(
        [(item_id, item.encode()) for item_id, item in enumerate(items)], tolerance
    )
    results = index.search([text.encode() for text in texts]).to_pylist()
    return [sorted(tuple(hit.values()) for hit in matches) for matches in results]


@pytest.mark.parametrize(
    "share", [0, 0.2, 0.5, 0.8, 1], ids=["head", "early", "middle", "late", "tail"]
)
def test_search_with_contiguous_edits_matches_brute_force_regardless_of_batching(share):
    tolerance, texts = MatchTolerance(), []
    items = [
        [f"{word}{item_id % 9}" for word in words(item_id, 7 + 2 * item_id)]
        for item_id in range(50)
    ]
    for item_id, item in enumerate(items):
        edits = tolerance.edits(len(item))
        position = int(share * (len(item) - edits))
        for n_deleted, n_inserted in ((edits, 0), (0, edits), (edits, edits)):
            passage = (
                item[:position]
                + words("new", n_inserted)
                + item[position + n_deleted :]
            )
            texts += [
                passage,
                words(-item_id, 9) + passage + words(-item_id, 3),
                passage[: len(item) - edits - 1],
            ]

    expected = set()
    for (position, text), (item_id, item) in product(
        enumerate(texts), enumerate(items)
    ):
        max_edits, vocab = tolerance.edits(len(item)), set(text)
        # Each word missing from the text costs an edit. This lower bound skips the DP table for most pairs.
        if (
            sum(word not in vocab for word in item) <= max_edits
            and (edits := min_substring_edit_distance(item, text)) <= max_edits
        ):
            expected.add((position, item_id, edits))

    index = BenchmarkIndex(
        [(item_id, " ".join(item).encode()) for item_id, item in enumerate(items)],
        tolerance,
    )
    batch = [" ".join(text).encode() for text in texts]
    batch_results = index.search(batch).to_pylist()
    actual = {
        (i, hit["item_id"], hit["edits"])
        for i, matches in enumerate(batch_results)
        for hit in matches
    }
    assert (
        actual <= expected
        and len(actual) >= tolerance.recall * len(expected)
        and len(expected) >= 300
    )
    assert batch_results == [index.search([text])[0].as_py() for text in batch]


@pytest.mark.parametrize("length", [80, 81, 400])
def test_shared_prefix_does_not_match_at_any_item_length(length):
    item = words("item", length)
    texts = [" ".join(item[: length // 2 + 1] + words("other", 50)), " ".join(item)]
    assert hits(texts[1:], texts) == [[], [(0, 0, len(texts[1]), 0, False)]]


def test_matches_short_items_and_scripts_without_spaces():
    items = ["Who wrote this poem?", "Zebra", "中国的首都是哪一个城市？"]
    texts = [
        "So who wrote this poem",
        "who wrote that poem",
        "a zebra, zebras",
        "请问abc中国的首都是哪个城市呢",
    ]
    assert hits(items, texts) == [
        [(3, 0, 22, 0, True)],
        [],
        [(2, 1, 7, 0, True)],
        [(5, 2, 15, 1, False)],
    ]
    assert hits(items, texts[2:3], MatchTolerance(min_words=1)) == [
        [(2, 1, 7, 0, False)]
    ]


def test_overlapping_matches_break_ties_by_earliest_end():
    assert hits(["a b a b a b"], ["a b a b a b a b"]) == [[(0, 0, 11, 0, False)]]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=6),
    st.lists(st.integers(0, 2), max_size=10),
)
def test_closest_passage_matches_brute_force(item, text):
    min_edits = min(
        edit_distance(item, text[start:stop])
        for stop in range(len(text) + 1)
        for start in range(stop + 1)
    )
    matches = decontamination.find_closest_passages(np.array(item), np.array(text), 1)
    assert [edits for _, _, edits in matches[:1]] == (
        [min_edits] if min_edits <= 1 else []
    )
    assert all(
        edit_distance(item, text[start:stop]) == edits for start, stop, edits in matches
    )


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    tokens = splitmix64(np.arange(200))
    original, shifted, unrelated = (
        cgk.embed(tokens, np.array([start]), 60, range(200)) for start in (0, 1, 99)
    )
    assert (original != shifted).mean() < 0.3 and (original != unrelated).mean() > 0.9


@pytest.mark.parametrize("index_bytes", [1 << 20, 500])
def test_handles_edge_cases_with_single_or_sharded_index(
    spark, index_bytes, monkeypatch
):
    written_cols, keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: written_cols.append(df.columns) or keep(scratch, df),
    )
    question = generate_text("question", 20)
    essay = words("essay", 150)
    null_id_text = generate_text("no id", 9)
    items = [
        (1, question),
        (1, question),
        (2, " ".join(essay)),
        (3, None),
        (4, ""),
        (None, null_id_text),
    ]
    items += [(5, "quick fox")]
    halves = " ".join(question.split()[:10]), " ".join(question.split()[10:])
    rows = [
        (1, f"{LONG_TEXT} İ😑 {question}"),
        (2, question.upper().replace(" ", ",\n")),
        (3, f"{question} {question}"),
        (4, " ".join(essay[20:])),
        (5, null_id_text),
        (5, null_id_text),
        *enumerate(halves, 6),
        (8, " ".join(essay[75:])),
        (9, "So, quick fox!"),
        *EDGE_CASE_ROWS,
    ]
    question_len = len(question)
    offset = len(LONG_TEXT) + 4
    expected = {
        1: [(1, offset, offset + question_len, 0)],
        2: [(1, 0, question_len + 19, 0)],
        3: [(1, 0, question_len, 0), (1, question_len + 1, 2 * question_len + 1, 0)],
        4: [(2, 0, len(rows[3][1]), 20)],
        5: [(None, 0, len(null_id_text), 0)],
    }
    docs = documents(spark, rows)
    benchmark = create_small_dataframe(spark, items, "item_id bigint, text string")
    actual = decontamination.with_benchmark_matches(
        docs, benchmark, index_bytes=index_bytes
    ).collect()
    assert [(row.doc.doc_id, row.passages) for row in actual] == [
        (row[0], expected.get(row[0], [])) for row in rows
    ]
    assert {row.doc.doc_id: row.phrases for row in actual if row.phrases} == {
        9: [(5, 4, 13, 0)]
    }
    assert {tuple(columns) for columns in written_cols} <= {
        ("digest", "hits"),
        ("digest", "earlier"),
    }
    assert (
        decontamination.drop_contaminated(docs, benchmark).collect()
        == docs.collect()[6:]
    )


def test_empty_benchmark_drops_no_documents(spark):
    benchmark = create_small_dataframe(spark, [], "item_id bigint, text string")
    assert (
        decontamination.drop_contaminated(
            documents(spark, EDGE_CASE_ROWS[:3]), benchmark
        ).count()
        == 3
    )
