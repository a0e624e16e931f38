"""Tests for text statistics, quantile sketches and adaptive thresholds against reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlake.llm import quality_rules, text_statistics
from formlake.scratch import Scratch
from formlake.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.llm.plain_models import compute_quality_metrics, plain_counts

FRAGMENTS = [*"a\n \r\0#😑\xa0", "a b c d ", "a a a\n"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_batch_counts_match_per_text_counts(texts):
    batch_counts = text_statistics._compute_counts(
        [text.encode() for text in texts]
    ).to_pylist()
    assert [tuple(counts.values())[:5] for counts in batch_counts] == list(
        map(plain_counts, texts)
    )


def test_same_text_passes_in_one_source_and_fails_in_another(spark):
    rows = [(doc_id, generate_text(doc_id), "en", "novels") for doc_id in range(300)]
    rows += [
        (doc_id, " | ".join(words(doc_id, 80)), "en", None)
        for doc_id in range(300, 360)
    ]
    table_text = " | ".join(words("table", 80))
    outliers = [
        (901, table_text, "en", "novels"),
        (902, table_text, "en", "tiny"),
        (903, table_text, "xx", "tiny"),
    ]
    repetitive_row = (904, " ".join(words(0, 10) * 5), "en", "novels")
    docs = documents(
        spark,
        [
            *rows,
            (900, table_text, "en", None),
            *outliers,
            repetitive_row,
            *EDGE_CASE_ROWS,
        ],
    )
    results = quality_rules.evaluate_rules(docs).collect()
    assert len(results) == len(rows) + 5 + len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in results if row.base_failed} == {-1, -2, -3, 904}
    assert {row.doc_id for row in results if not row.kept} == {
        -1,
        -2,
        -3,
        901,
        902,
        903,
        904,
    }
    assert all(
        "symbol_share" in row.failed_rules
        for row in results
        if row.doc_id in (901, 902, 903)
    )


def test_small_corpus_uses_only_base_rules(spark):
    docs = documents(
        spark,
        [(1, generate_text(1, 20).upper()), (2, generate_text(2, 19)), (None, None)],
    )
    assert quality_rules.filter_by_quality(docs).collect() == docs.collect()[:1]


def test_merged_sketches_match_exact_quantiles_within_one_percent(spark):
    texts = [
        " ".join(word * (1 + doc_id % 7) for word in words(doc_id, 30))
        for doc_id in range(401)
    ]
    docs = documents(
        spark,
        [(doc_id, text, "en", f"s{doc_id % 3}") for doc_id, text in enumerate(texts)],
    )
    counts_df = Scratch(spark, "test").keep(
        docs.withColumn("counts", text_statistics.statistics("text"))
    )
    sketches = (
        quality_rules.build_sketches(counts_df.filter(condition))
        for condition in ("doc_id < 99", "doc_id >= 99")
    )
    merged = quality_rules.merge(*sketches)
    actual = (
        quality_rules.compute_quantiles(merged)
        .filter("pooled = 2 AND measure = 'word_length'")
        .first()
    )
    exact = np.quantile(
        [(len(text) - 29) / 30 for text in texts],
        [0.25, 0.5, 0.75],
        method="inverted_cdf",
    )
    assert actual.size == 401 and [actual.p25, actual.p50, actual.p75] == pytest.approx(
        exact, rel=0.01
    )


def test_rule_results_match_sort_based_reference(spark):
    def make_text(seed):
        rng = random.Random(seed)
        noise = rng.choice(["|", "SHOUT", "1234", "x" * 60])
        rate = rng.random() ** (12 if seed % 3 else 3)
        return " ".join(
            noise if rng.random() < rate else word
            for word in words(seed, rng.randint(15, 90))
        )

    def compute_quartiles(values):
        exact = (
            sorted(values)[math.ceil(q * len(values)) - 1] for q in (0.25, 0.5, 0.75)
        )
        return [
            max(1.02 ** (math.ceil(math.log(value * 1e4 + 1, 1.02)) - 0.5) - 1, 0) / 1e4
            for value in exact
        ]

    group_keys = [("en", "forum"), ("en", None), ("de", "news")] * 150 + [
        ("en", "tiny"),
        (None, "tiny"),
    ] * 20
    rows = [
        (doc_id, make_text(doc_id), *group_key)
        for doc_id, group_key in enumerate(group_keys)
    ]
    metrics = {row[0]: compute_quality_metrics(row[1]) for row in rows}
    groups = defaultdict(list)
    base_valid_rows = [
        row
        for row in rows
        if metrics[row[0]]["n_words"] >= 20
        and metrics[row[0]]["repeat_word_share"] <= 0.3
    ]
    for doc_id, _, *group_key in base_valid_rows:
        for depth in range(3):
            groups[tuple(group_key[:depth])].append(metrics[doc_id])

    def passes_adaptive_rules(doc_id, _, *group_key):
        peers = next(
            groups[group_key[:depth]]
            for depth in (2, 1, 0)
            if len(groups[group_key[:depth]]) >= 50
        )
        for name, (lower_margin, upper_margin) in quality_rules.RULES.items():
            (p25, median, p75), value = (
                compute_quartiles([peer[name] for peer in peers]),
                metrics[doc_id][name],
            )
            if lower_margin and median - value > max(lower_margin, 8 * (median - p25)):
                return False
            if upper_margin and value - median > max(upper_margin, 8 * (p75 - median)):
                return False
        return True

    expected = {row[0] for row in base_valid_rows if passes_adaptive_rules(*row)}
    assert {
        row.doc_id
        for row in quality_rules.evaluate_rules(documents(spark, rows)).collect()
        if row.kept
    } == expected
    assert 300 < len(expected) < len(base_valid_rows) - 10


def test_adaptive_thresholds_are_inclusive(spark):
    schema = "pooled int, lang string, source string, limits map<string, struct<low double, high double>>"
    limits_df = create_small_dataframe(
        spark, [(0, "en", "web", [("word_length", (3.0, 4.0))])], schema
    )
    docs = documents(
        spark,
        [(size, " ".join(f"{n:0{size}d}" for n in range(20))) for size in (2, 3, 4, 5)],
    )
    assert sorted(
        row.doc_id
        for row in quality_rules.filter_by_quality(docs, limits=limits_df).collect()
    ) == [3, 4]
