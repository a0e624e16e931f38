"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

import math
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import Row
from pyspark.sql import functions as F

from formlake.llm import logistic, rule_ensemble, toxicity
from formlake.llm.examples import sample_examples
from formlake.scratch import Scratch
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    labels,
    words,
)
from tests.llm.plain_models import compute_quality_metrics, hash_word

# Harmless synthetic words used as placeholders for abusive language.
INSULTS = "blorp snarfle grumpkin zibble quonk".split()
EDGE_CASE_LABELS = [(-1, 0), (-2, None), (-5, 1), (-5, 0), (None, 1), (999_999, 1)]


def make_toxicity_text(seed, is_toxic):
    rng = random.Random(seed)
    tokens = words(seed, rng.randint(40, 300))
    for _ in range(is_toxic * max(2, len(tokens) // 60)):
        tokens.insert(
            rng.randrange(len(tokens)),
            rng.choice(INSULTS).title() + rng.choice(["", "!"]),
        )
    return " ".join(tokens)


def make_quality_text(seed, is_high_quality):
    tokens = words(seed, 30 + seed % 90)
    low_quality_texts = [
        " | ".join(tokens),
        " ".join(tokens).upper(),
        " ".join(tokens[:3] * 30),
    ]
    return " ".join(tokens) if is_high_quality else low_quality_texts[seed % 3]


def window_gains(dictionaries, text):
    def compressed_size(window, dict_bytes):
        settings = {
            "min_match": 4,
            "search_log": 3,
            "hash_log": 17,
            "chain_log": 16,
            "write_dict_id": False,
        }
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY, **settings
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            ).compress(window)
        )

    word_hashes = [
        hash_word(word[:5], 0) + hash_word(word, 1)
        for word in re.findall(r"[^\W_]+", text.lower())
    ]
    windows = [
        b"".join(word_hashes[start : start + 32]) + bytes(64)
        for start in range(0, len(word_hashes), 32)
    ]
    gains = [
        compressed_size(w, dictionaries.ordinary)
        - compressed_size(w, dictionaries.toxic)
        for w in windows
    ]
    return [min(max(gain, 0), 47) for gain in gains]


def reference_toxicity(model, text):
    gains = window_gains(model.dictionaries, text)
    flagged = [gain for gain in gains if gain >= model.least_gain]
    features = (
        1,
        math.log1p(sum(flagged) / 8),
        math.log1p(sum(flagged) / (len(gains) + 2)),
        math.log(len(gains) + 2),
    )
    logit = sum(weight * value for weight, value in zip(model.coefficients, features))
    return 1 / (1 + math.exp(-logit)), len(gains), len(flagged)


def reference_quality(model, text):
    metrics = compute_quality_metrics(text)
    logit = model.intercept
    for rule, weight in model.weights.items():
        logit += weight * all(
            (metrics[feature] > threshold) == above
            for feature, above, threshold in rule.conditions
        )
    return 1 / (1 + math.exp(-logit))


def test_toxicity_model_detects_sparse_insults(spark):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    toxic_suffix_row = (-9, f"{LONG_TEXT} {' '.join(INSULTS)}")
    docs = documents(
        spark,
        [
            *(
                (doc_id, make_toxicity_text(doc_id, label))
                for doc_id, label in label_rows
            ),
            *EDGE_CASE_ROWS,
            toxic_suffix_row,
        ],
    )
    model = toxicity.fit(
        docs, labels(spark, "toxic", label_rows[:400] + EDGE_CASE_LABELS)
    )
    predictions = collect_by_id(
        docs.select("doc_id", model.predict("text").alias("found")).select(
            "doc_id", "found.*"
        )
    )
    assert (
        sum(
            (predictions[doc_id].score >= 0.7) != label
            for doc_id, label in label_rows[400:]
        )
        <= 2
    )
    assert {predictions[doc_id].score for doc_id in (-1, -2, -3)} == {0.0}
    assert (
        predictions[-9].toxic_windows > predictions[-4].toxic_windows
        and predictions[-4].score < 0.5
    )
    assert zstandard.ZstdCompressionDict(model.dictionaries.toxic).dict_id()
    for doc_id, label in label_rows[400:]:
        assert predictions[doc_id][1:] == pytest.approx(
            reference_toxicity(model, make_toxicity_text(doc_id, label))
        )

    (gain,) = window_gains(model.dictionaries, "Such a blorp")
    results = [
        replace(model, least_gain=threshold)._predict([b"Such a blorp"])[0]
        for threshold in (gain, gain + 1)
    ]
    assert [result["toxic_windows"].as_py() for result in results] == [1, 0]


def test_toxicity_model_learns_large_vocabulary(spark):
    # Synthetic insults. Each produces two hashes: one for the stem and one for the full word.
    insults = [f"{i:05d}blorp" for i in range(1_500)]
    rows = [
        (n, " ".join(words(n, 60) + random.Random(n).sample(insults, 60 * (n % 2))))
        for n in range(2_400)
    ]
    model = toxicity.fit(
        documents(spark, rows),
        labels(spark, "toxic", [(n, n % 2) for n, _ in rows]),
        4_000,
        1 << 17,
    )
    gains = [
        window_gains(model.dictionaries, f"Such a {insult}")[0] for insult in insults
    ]
    assert sum(gain >= 4 for gain in gains) >= 0.99 * len(insults)
    assert window_gains(model.dictionaries, "Such a kindness")[0] <= 1


def test_trained_dictionary_respects_size_limit_and_separates_classes():
    rng = random.Random(0)
    insults = [f"{i}blorp" for i in range(40)]
    hashed_texts = toxicity._hash_words(
        [" ".join(rng.sample(insults, 5)).encode() for _ in range(400)]
    )
    excerpts = [Row(label=True, excerpt=hashes.tobytes()) for hashes in hashed_texts]
    toxic, non_toxic = toxicity._train_dictionaries(
        excerpts, {True: np.concatenate(hashed_texts), False: np.zeros(0)}, 4096
    )
    assert len(toxic) <= 4096 and zstandard.ZstdCompressionDict(toxic).dict_id()
    clean_text = " ".join(words(0, 30))
    dictionaries = toxicity.CompressionDictionaries(toxic, non_toxic, 32)
    gains = dictionaries.gains(
        [clean_text.encode(), f"{clean_text} 7blorp".encode()]
    ).argmax(axis=1)
    assert gains[0] <= 1 and gains[1] >= 6


def test_sparse_rule_ensemble_detects_low_quality_text(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)]
    docs = documents(
        spark,
        [
            *(
                (doc_id, make_quality_text(doc_id, label))
                for doc_id, label in label_rows
            ),
            *EDGE_CASE_ROWS,
        ],
    )
    model = rule_ensemble.fit(
        docs, labels(spark, "quality", label_rows[:400] + EDGE_CASE_LABELS)
    )
    predictions = collect_by_id(
        docs.select("doc_id", model.score("text").alias("score"))
    )
    assert (
        sum(
            (predictions[doc_id].score >= 0.3) != label
            for doc_id, label in label_rows[400:]
        )
        <= 2
    )
    assert (
        0 < len(model.weights) <= 25
        and len(str(model).splitlines()) == len(model.weights) + 1
    )
    assert predictions[-1].score == predictions[-2].score and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    for doc_id, label in label_rows:
        assert predictions[doc_id].score == pytest.approx(
            reference_quality(model, make_quality_text(doc_id, label))
        )


def test_rule_threshold_is_exclusive(spark):
    model = rule_ensemble.RuleEnsemble(
        0.0, {rule_ensemble.Rule((rule_ensemble.Condition("n_words", True, 2),)): 50.0}
    )
    assert documents(spark, [(1, "a b"), (2, "a b c")]).select(
        model.score("text")
    ).collect() == [(0.5,), (1.0,)]


def test_unknown_tree_format_raises(spark, monkeypatch):
    monkeypatch.setattr(rule_ensemble, "_BRANCH", re.compile("another format"))
    sample = pa.table({"label": [0, 1] * 20, "values": [[0.0], [1.0]] * 20})
    with pytest.raises(RuntimeError, match="unknown format"):
        rule_ensemble._fit_forest_rules(spark, sample, ["x"], 2, 1)


def test_single_class_labels_produce_constant_scores(spark):
    docs = documents(spark, [(1, "one text"), (2, make_quality_text(2, True))])
    quality_col = rule_ensemble.fit(
        docs, labels(spark, "quality", [(1, 1), (2, 1)])
    ).score("text")
    toxicity_col = toxicity.fit(docs, labels(spark, "toxic", [(1, 0), (2, 0)])).predict(
        "text"
    )["score"]
    ((quality_score, toxicity_score),) = set(
        docs.select(quality_col, toxicity_col).collect()
    )
    assert quality_score > 0.5 > toxicity_score


def test_parses_each_tree_path_into_a_rule():
    debug_string = """RandomForestClassificationModel: uid=x
  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 5.0)
     Predict: 0.0
"""
    rules = map(str, rule_ensemble.parse_tree_rules(debug_string, ["x"]))
    assert list(rules) == ["x <= 5", "x <= 0.0001", "x <= 5 AND x > 0.0001", "x > 5"]


def test_lasso_converges_and_drops_noise_features():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(2_000), rng.random((2_000, 12)) < 0.4])
    targets = rng.random(2_000) < logistic.probability(
        3 * features[:, 1] - 2 * features[:, 2]
    )
    coefficients = logistic.fit(features, targets, np.ones(2_000), lasso=40)
    assert np.flatnonzero(coefficients[1:]).tolist() == [0, 1]
    gradient = features.T @ (logistic.probability(features @ coefficients) - targets)
    assert (
        gradient[:3] == pytest.approx([0, -40, 40], abs=1)
        and (np.abs(gradient[3:]) <= 40).all()
    )


def test_sample_is_capped_per_label_and_independent_of_row_order(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "'x' AS text", "int(id < 5) AS rare"
    )
    input_dfs = docs, docs.sort(F.desc("doc_id"))
    samples = [
        sample_examples(df, df, "rare", 20, Scratch(spark, "test")) for df in input_dfs
    ]
    first, second = (sorted(sample.rows.collect()) for sample in samples)
    assert first == second and [row.label for row in first] == [1] * 5 + [0] * 20
    assert samples[0].totals == {0: 2_995, 1: 5}
