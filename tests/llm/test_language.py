"""Tests for language identification on unseen texts."""

import math
from collections import Counter

import numpy as np
import pytest

from formlake.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    return language.fit(documents(spark, rows + EDGE_CASE_ROWS), per_language=25)


def predictions(spark, model, rows):
    predicted_df = documents(spark, rows).select(
        "doc_id", model.predict("text").alias("found")
    )
    return collect_by_id(predicted_df.select("doc_id", "found.*"))


def test_identifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rows = [
        (doc_id, generate_text(f"new {doc_id}", 12, lang).title(), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 25)
    ]
    mostly_french = (
        500,
        generate_text(0, 500, "de") + " " + generate_text(0, 5_000, "fr"),
        "fr",
    )
    actual = predictions(
        spark, model, [*rows, mostly_french, *EDGE_CASE_ROWS, (-9, "12 % 😑")]
    )
    for doc_id, _, lang in [*rows, mostly_french]:
        assert actual[doc_id].lang_pred == lang and 0.5 < actual[doc_id].score <= 1
    assert {actual[doc_id][1:] for doc_id in (-1, -2, -3, -9)} == {
        ("und", 0.0, None, False)
    }
    assert actual[-4].lang_pred == actual[None].lang_pred == "en"


def test_long_bilingual_text_is_ambiguous(spark, model):
    bilingual_text = f"{generate_text(1, 5_000, 'de')} {generate_text(1, 5_000, 'fr')}"
    actual = predictions(
        spark, model, [(1, bilingual_text), (2, generate_text(2, 40, "de"))]
    )
    assert actual[1].ambiguous and {actual[1].lang_pred, actual[1].runner_up} == {
        "de",
        "fr",
    }
    assert not actual[2].ambiguous


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 30, "de")),
            (2, generate_text(2, 30, "ru")),
            (3, None),
            (4, "漢"),
        ],
    )
    assert language.filter_by_language(docs, model).collect() == docs.collect()[:2]
    assert collect_by_id(language.filter_by_language(docs, model, ["ru"])).keys() == {2}


@pytest.mark.parametrize("languages", [4, 7, 40])
def test_decode_corrects_bit_errors_and_preserves_ties(languages):
    codes = language.build_codewords(languages)
    num_bits = codes.shape[1]
    model = language.LanguageModel(
        [], codes, np.zeros(0), np.full(codes.shape, 1 / num_bits)
    )
    bit_flips = np.where(np.arange(num_bits) < num_bits // 7, -1, 1)
    assert model.decode(5.0 * codes * bit_flips).argmax(axis=1).tolist() == list(
        range(languages)
    )
    (tied_scores,) = model.decode(5.0 * (codes[:1] + codes[1:2]))
    assert tied_scores[0] == pytest.approx(tied_scores[1])


def test_decode_downweights_unreliable_bits():
    codes = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[3.0, -2.0, -2.0]])
    reliabilities = np.full((2, 3), 1 / 3), np.array([[0.6, 0.2, 0.2]] * 2)
    uniform, weighted = (
        language.LanguageModel([], codes, np.zeros(0), weights)
        for weights in reliabilities
    )
    assert (uniform.decode(margins).argmax(), weighted.decode(margins).argmax()) == (
        1,
        0,
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("en", ("en", 1.0))]
)
def test_fewer_than_two_languages(spark, lang, expected):
    rows = [(1, "some words", lang)]
    assert (
        predictions(spark, language.fit(documents(spark, rows)), rows)[1][1:3]
        == expected
    )


def test_nine_language_model_matches_python_reference(spark):
    def make_text(seed, lang_index):
        """Generate text in a synthetic language by shifting the alphabet."""
        return "".join(
            c if c == " " else chr(97 + (ord(c) + 3 * lang_index) % 26)
            for c in generate_text(seed, 30)
        )

    def count_ngrams(text):
        letters = [0] * 3 + [ord(c) * c.isalpha() for c in text] + [0] * 3
        counts = Counter()
        for start in range(len(letters) - 3):
            rolling_hash = letters[start] * 0x9E3779B1
            for letter in letters[start + 1 : start + 4]:
                rolling_hash = (rolling_hash + letter) * 0x9E3779B1 % 2**32
                counts[rolling_hash >> 22] += 1
        return Counter({ngram: count for ngram, count in counts.items() if ngram})

    examples = [
        [make_text(seed, lang_index) for seed in range(8)] for lang_index in range(9)
    ]
    rows = [
        (8 * n + seed, text, f"l{n}")
        for n, texts in enumerate(examples)
        for seed, text in enumerate(texts)
    ]
    model = language.fit(documents(spark, rows), hash_bits=10)
    unseen = [(n, make_text("unseen", n)) for n in range(9)] + [
        (9, f"{make_text('both', 0)} {make_text('both', 1)}")
    ]
    actual = predictions(spark, model, unseen)

    totals = [sum(map(count_ngrams, texts), Counter()) for texts in examples]
    profiles = [
        [counts[n] / size + 0.02 / 1024 for n in range(1024)]
        for counts in totals
        if (size := counts.total())
    ]
    train_counts = [list(map(count_ngrams, texts)) for texts in examples]
    test_counts = [count_ngrams(text) for _, text in unseen]

    def compute_margin(counts, log_odds):
        return sum(log_odds[ngram] * count for ngram, count in counts.items()) / (
            counts.total() + 10
        )

    losses = [[0.0] * 9 for _ in unseen]
    total_weights = [0.0] * 9
    for bits in model.codes.T.tolist():
        groups = (
            [profile for profile, bit in zip(profiles, bits) if bit == sign]
            for sign in (1, -1)
        )
        positive, negative = (
            [sum(freqs) / len(freqs) for freqs in zip(*group)] for group in groups
        )
        log_odds = [math.log(p / q) for p, q in zip(positive, negative)]
        margins = [
            [compute_margin(counts, log_odds) for counts in lang_counts]
            for lang_counts in train_counts
        ]
        scale = (
            6
            * len(rows)
            / sum(abs(margin) for lang_margins in margins for margin in lang_margins)
        )
        for lang_index, (bit, lang_margins) in enumerate(zip(bits, margins)):
            accuracy = (sum(bit * margin > 0 for margin in lang_margins) + 1) / (
                len(lang_margins) + 2
            )
            total_weights[lang_index] += accuracy
            for loss, counts in zip(losses, test_counts):
                loss[lang_index] += accuracy * math.log1p(
                    math.exp(-bit * scale * compute_margin(counts, log_odds))
                )

    for (doc_id, _), loss in zip(unseen, losses):
        likelihoods = [
            math.exp(-2 * total / weight) for total, weight in zip(loss, total_weights)
        ]
        assert actual[doc_id].lang_pred == f"l{likelihoods.index(max(likelihoods))}"
        assert actual[doc_id].score == pytest.approx(
            max(likelihoods) / sum(likelihoods), abs=1e-4
        )
    assert [actual[doc_id].lang_pred for doc_id in range(9)] == [
        f"l{lang_index}" for lang_index in range(9)
    ]
