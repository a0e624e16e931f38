"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from formlake.llm import near_duplicates
from formlake.llm.minhash import MinHash
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    words,
)


def shingles(text, size):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def brute_force_duplicate_groups(rows, shingle_size):
    shingle_sets = [(row[0], shingles(row[1], shingle_size)) for row in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            overlap
            and None not in (left_id, right_id)
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_set), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def edited(tokens, num_edits, rng):
    result = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        result[position] = f"x{rng.randrange(10**6)}"
    return result


def test_groups_match_brute_force_with_dissimilar_bucket_hubs(spark):
    rng, texts = random.Random(0), []
    # Near-duplicate pairs in buckets whose hub is just below the similarity threshold for both documents.
    for _ in range(25):
        variant = edited(words("template", 200), 4, rng)
        texts += [variant, edited(variant, 5, rng)]
    texts += [edited(words("crowd", 120), rng.randrange(4), rng) for _ in range(60)]
    texts += [words("chain", 400)[start : start + 100] for start in range(0, 120, 9)]
    distinct = [f"w{i}" for i in range(103)]
    at_threshold = distinct[:83]
    below_threshold = distinct[21:]
    texts += [
        distinct,
        at_threshold,
        below_threshold,
        ["A", "b"],
        ["a\tB"],
        ["É"],
        ["é"],
        ["a\xa0b"],
        [LONG_TEXT, "more"],
    ]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, " ".join(text)) for doc_id, text in enumerate(texts)),
    ]
    rows += [
        (900, generate_text(1)),
        (901, generate_text(1)),
        (901, generate_text(2)),
        (902, generate_text(2) + " end"),
        (None, generate_text(1)),
    ]

    docs = documents(spark, rows)
    result_df = near_duplicates.components(
        docs, MinHash(shingle_words=4), tile_rows=8, tile_bytes=12_000
    )
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        brute_force_duplicate_groups(rows, 4), key=repr
    )


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS[:3],
            *EDGE_CASE_ROWS[4:],
            (3, generate_text(0)),
            (2, generate_text(0) + " end"),
            (4, generate_text(0)),
        ],
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and {row[4:] for row in rows} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }
    assert sorted((row.doc_id for row in rows), key=str) == [-1, -2, -3, -5, 2, None]


@pytest.mark.parametrize("size", [5, 50, 2_000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for trial in range(60):
        union = [f"{trial}-{i}".encode() for i in range(size)]
        signatures = minhash._sign(
            [b" ".join(union), b" ".join(union[: size * 4 // 5])]
        ).field("signature")
        matches = np.equal(
            *(
                np.frombuffer(signature, np.uint8)
                for signature in signatures.to_pylist()
            )
        )
        assert (
            matches.reshape(minhash.bands, -1).all(axis=1).any()
            and matches.sum() >= minhash.least_agreement
        )
        match_rates.append(matches.mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.02)


def test_overlap_index_is_exact_and_stores_only_differences_from_template():
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(100), 95)) | set(rng.sample(range(100, 400), 5))
        for _ in range(60)
    ]
    index = near_duplicates.OverlapIndex(
        [np.array(list(members)) for members in sets], 500
    )
    assert len(index.holders) == 10 * len(sets)
    for query in (sets[0], set(), set(range(500)), {3, 499}):
        assert index.common(np.array(list(query), np.int64)).tolist() == [
            len(query & members) for members in sets
        ]
