"""Language identification using error-correcting output codes.

Each language is assigned a binary codeword. For each bit, a binary naive Bayes classifier over hashed character
n-grams separates the languages with that bit set from the rest. The predicted language is the one whose
codeword minimises the loss against the classifier margins, with each bit weighted by its classifier's
accuracy on that language (Escalera, Pujol and Radeva, "Loss-Weighted Decoding for Error-Correcting
Output Coding", 2008). Codewords differ in many bits, so decoding tolerates a few classifier errors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.batches import (
    CodePointBatch,
    iter_text_batches,
    in_category,
    lower_case,
    map_texts,
    to_struct_array,
    encode_utf8,
)
from formlake.llm.examples import sample_examples
from formlake.scratch import Scratch
from formlake.shipping import ship_library

UNDETERMINED = "und"
MIN_SCORE_GAP = 0.7

_MAX_NGRAM_SIZE = 4
_MAX_EXHAUSTIVE_LANGUAGES = 7
_UNSEEN_SHARE = 0.02
# Margins are scaled to _TYPICAL_MARGIN for monolingual text; _FEW_NGRAMS shrinks them towards zero for short texts.
_TYPICAL_MARGIN = 6.0
_FEW_NGRAMS = 10


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1/-1 values per language.

    For a small number of languages, use an exhaustive code with one bit per binary split. Otherwise, generate
    100 random codes of 10 log2(n_languages) balanced bits and pick the one with the largest minimum Hamming distance.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``weights`` has a row of n-gram log odds per bit; ``codes`` and ``reliability`` have a row per language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(
        self, text: Column | str, min_score_gap: float = MIN_SCORE_GAP
    ) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``, which is typical
        of texts split evenly between two languages. Ties are broken alphabetically. If the text is null or has
        no letters, or the model has no languages, the result is ``und`` with score 0 and is not ambiguous.
        Texts are never truncated.
        """
        return_type = (
            "lang_pred string, score double, runner_up string, ambiguous boolean"
        )
        return map_texts(text, partial(self._predict, min_score_gap), return_type)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language scores that sum to 1."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        is_set = self.codes > 0
        losses = (
            loss_if_set @ (self.reliability * is_set).T
            + loss_if_clear @ (self.reliability * ~is_set).T
        )
        # Two codewords differ in about half of the total bit weight, so doubling scales losses to a single margin.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _predict(self, min_score_gap: float, texts: list[bytes]) -> pa.Array:
        characters = CodePointBatch(texts)
        is_classifiable = (
            characters.count(in_category("L").take(characters.codes)) > 0
        ) & bool(self.languages)
        scores = np.pad(
            self.decode(_compute_margins(self.weights, characters)), ((0, 0), (0, 2))
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        best_score, second_score = np.take_along_axis(scores, top_indices, axis=1).T
        top_languages = np.array([*self.languages, None, None], object)[top_indices]
        return to_struct_array(
            lang_pred=pa.array(
                np.where(is_classifiable, top_languages[:, 0], UNDETERMINED),
                pa.string(),
            ),
            score=np.where(is_classifiable, best_score, 0.0),
            runner_up=pa.array(
                np.where(is_classifiable, top_languages[:, 1], None), pa.string()
            ),
            ambiguous=is_classifiable & (best_score - second_score < min_score_gap),
        )


def fit(
    docs: DataFrame, per_language: int = 5_000, hash_bits: int = 15
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``per_language`` documents per language.

    Rows with a null id or language are skipped, duplicate ids count once, and other columns are ignored.
    With no examples the model has no languages; with a single language it always predicts that language.
    """
    ship_library(docs.sparkSession)
    with Scratch(docs.sparkSession, "language") as scratch:
        examples, label_counts = sample_examples(
            docs, docs, "lang", per_language, scratch
        )
        languages = list(label_counts)
        codes = build_codewords(len(label_counts))
        if len(languages) < 2:
            return LanguageModel(
                languages,
                codes,
                np.zeros((0, 1 << hash_bits), np.float32),
                np.ones(codes.shape),
            )
        examples = examples.select(
            (F.array_position(F.lit(languages), F.col("label")) - 1).alias("language"),
            "text",
        )
        weights = _train_bit_classifiers(examples, codes, hash_bits)
        return LanguageModel(languages, codes, *_calibrate(examples, codes, weights))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score_gap: float = MIN_SCORE_GAP,
) -> DataFrame:
    """Filter ``docs`` to rows unambiguously in one of ``languages`` (default: all of the model's languages)."""
    languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    prediction = F.array(model.predict("text", min_score_gap))
    return docs.filter(
        F.exists(
            prediction, lambda pred: pred.lang_pred.isin(languages) & ~pred.ambiguous
        )
    )


@cache
def _char_normalisation_table() -> np.ndarray:
    """Return a lookup table that lowercases letters and marks and maps all other code points to zero."""
    return lower_case() * in_category("L", "M")


def _ngram_counts(characters: CodePointBatch, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield a count vector of hashed character 2- to 4-grams for each text."""
    padding = _MAX_NGRAM_SIZE - 1
    letters = np.insert(
        _char_normalisation_table().take(characters.codes),
        characters.bounds.repeat(padding),
        0,
    )
    bounds = (characters.bounds + padding * np.arange(len(characters.bounds))).tolist()
    rolling_hash = letters[:-padding] * np.uint32(0x9E3779B1)
    features = np.empty((padding, len(rolling_hash)), np.uint32)
    for offset in range(1, _MAX_NGRAM_SIZE):
        rolling_hash += letters[offset : offset + len(rolling_hash)]
        rolling_hash *= np.uint32(0x9E3779B1)
        np.right_shift(rolling_hash, 32 - hash_bits, out=features[offset - 1])
    for start, stop in zip(bounds, bounds[1:]):
        counts = np.bincount(features[:, start:stop].ravel(), minlength=1 << hash_bits)
        # Ignore n-grams with no letters, which hash to zero.
        counts[0] = 0
        yield counts


def _compute_margins(weights: np.ndarray, characters: CodePointBatch) -> np.ndarray:
    """Compute mean n-gram log odds per text and bit. Summing would be overconfident on long texts."""
    count_vectors = (
        counts.astype(np.float32)
        for counts in _ngram_counts(characters, weights.shape[1].bit_length() - 1)
    )
    return np.array(
        [weights @ counts / (counts.sum() + _FEW_NGRAMS) for counts in count_vectors],
        np.float64,
    )


def _train_bit_classifiers(
    examples: DataFrame, codes: np.ndarray, hash_bits: int
) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            chunks = map(CodePointBatch, iter_text_batches(batch["text"]))
            count_vectors = (
                counts for chunk in chunks for counts in _ngram_counts(chunk, hash_bits)
            )
            for language, counts in zip(batch["language"].to_pylist(), count_vectors):
                totals[language] += counts
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(seen), language),
                    "ngram": seen,
                    "uses": counts[seen],
                }
            )

    texts = examples.select("language", encode_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition_ngrams, "language bigint, ngram bigint, uses bigint"
    )
    language, ngram, frequency = map(
        np.array,
        partial_counts.groupBy("language", "ngram").sum("uses").toArrow().columns,
    )
    counts = np.zeros((len(codes), 1 << hash_bits))
    counts[language, ngram] = frequency
    profiles = counts / counts.sum(axis=1, keepdims=True).clip(1) + _UNSEEN_SHARE / (
        1 << hash_bits
    )

    def log_likelihood(class_mask: np.ndarray) -> np.ndarray:
        return np.log((class_mask / class_mask.sum(axis=0)).T @ profiles)

    return (log_likelihood(codes > 0) - log_likelihood(codes < 0)).astype(np.float32)


def _calibrate(
    examples: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled ``weights`` and each language's per-bit accuracy, normalised so that rows sum to 1."""
    margins = map_texts(
        "text",
        lambda texts: pa.array(
            _compute_margins(weights, CodePointBatch(texts)).tolist()
        ),
        "array<double>",
    )
    bit_margins = examples.select(
        "language", F.posexplode(margins).alias("bit", "margin")
    )
    # Cast to decimal so the result does not depend on summation order.
    aggregates = (
        F.sum(F.sign("margin")),
        F.count("*"),
        F.avg(F.abs("margin").cast("decimal(12, 6)")),
    )
    accuracy = np.full(codes.shape, 0.5)
    mean_abs_margin = np.zeros(codes.shape)
    for language, bit, sign_sum, count, mean in (
        bit_margins.groupBy("language", "bit").agg(*aggregates).collect()
    ):
        accuracy[language, bit] = (
            (count + sign_sum * codes[language, bit]) / 2 + 1
        ) / (count + 2)
        mean_abs_margin[language, bit] = mean
    scale = _TYPICAL_MARGIN / mean_abs_margin.mean(axis=0).clip(1e-6)
    return (weights * scale[:, None]).astype(np.float32), accuracy / accuracy.sum(
        axis=1, keepdims=True
    )
