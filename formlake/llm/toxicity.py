"""Score toxicity by comparing how well a text compresses with toxic and non-toxic dictionaries.

One Zstandard dictionary is trained on toxic text and one on non-toxic (``ordinary``) text. Each window of a
document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves over the other.

Abuse is often limited to a few words in otherwise non-toxic text, where chance matches on common syllables
would mask the signal. Two steps prevent this. First, texts are compressed at the word level: each word is
encoded as two fixed-width hash codes, one for its stem and one for the full word. Second, each dictionary's
training data excludes codes that occur at a similar rate in the other class.

Calibration selects the gain threshold for flagging a window and fits a logistic regression that maps flagged
windows to a probability. It uses only out-of-fold gains, from dictionaries not trained on the document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm import logistic
from formlake.llm.batches import (
    CodePointBatch,
    in_category,
    lower_case,
    map_texts,
    hash_multipliers,
    offsets,
    splitmix64,
    to_struct_array,
)
from formlake.llm.examples import sample_examples
from formlake.scratch import Scratch
from formlake.session import run_in_parallel

_STEM_LENGTH = 5
_FOLDS = 3
_GAIN_LEVELS = 48
_MIN_SAMPLES = 8
# Minimum frequency ratio between classes and minimum G statistic (p < 0.0005) for a discriminative code.
_LEAST_LIFT, _LEAST_EVIDENCE = 8, 12.1
# Zstandard stores a block uncompressed unless it saves a few percent. This padding guarantees that saving.
_TAIL = bytes(64)


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes
    window_words: int

    def gains(self, texts: list[bytes]) -> np.ndarray:
        """Return a histogram of window gains for each text, with gains clipped to ``[0, _GAIN_LEVELS - 1]``."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        width = 2 * self.window_words
        histograms = np.zeros((len(texts), _GAIN_LEVELS), np.int64)
        for histogram, codes in zip(histograms, _hash_words(texts)):
            windows = (
                codes[start : start + width].tobytes() + _TAIL
                for start in range(0, len(codes), width)
            )
            gains = np.fromiter(
                (
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                np.int64,
            )
            histogram += np.bincount(
                gains.clip(0, _GAIN_LEVELS - 1), minlength=_GAIN_LEVELS
            )
        return histograms


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: CompressionDictionaries
    least_gain: int
    coefficients: tuple[float, ...]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (toxicity probability), ``n_windows`` and ``toxic_windows``.

        Windows cover the full text regardless of length, and count as toxic if their gain is at or above the
        calibrated threshold. Null texts and texts without words score 0. Identical texts get identical scores.
        """
        return map_texts(
            text, self._predict, "score double, n_windows bigint, toxic_windows bigint"
        )

    def _predict(self, texts: list[bytes]) -> pa.Array:
        gains = self.dictionaries.gains(texts)
        n_windows = gains.sum(axis=1)
        scores = logistic.probability(
            _build_features(gains, self.least_gain) @ self.coefficients
        ) * (n_windows > 0)
        return to_struct_array(
            score=scores,
            n_windows=n_windows,
            toxic_windows=gains[:, self.least_gain :].sum(axis=1),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4_000,
    dictionary_bytes: int = 1 << 16,
    window_words: int = 32,
) -> ToxicityModel:
    """Train a model on up to ``max_per_label`` documents per class, as labeled by ``labels.toxic`` (1 or 0).

    Null labels and ids are ignored. Duplicate ids count once and are toxic if any of their labels is. Other
    columns are ignored. If either class has no examples, all texts containing words get the same score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean"))
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        examples_df, class_counts = sample_examples(
            docs, labels, "toxic", max_per_label, scratch
        )
        # Assign duplicate texts to the same fold to prevent data leakage.
        examples_df = examples_df.withColumn(
            "fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS))
        )
        code_counts_df = scratch.keep(_count_codes(examples_df))
        # The last vocabulary is built from all folds and is used for the final model.
        selection_tasks = (
            partial(_select_discriminative_codes, code_counts_df, fold)
            for fold in range(_FOLDS + 1)
        )
        vocabularies = run_in_parallel(docs.sparkSession, selection_tasks)

        selected_codes = np.concatenate(
            [codes for vocabulary in vocabularies for codes in vocabulary.values()]
        )
        excerpt_col = map_texts(
            "text", partial(_extract_excerpts, selected_codes), "binary"
        ).alias("excerpt")
        excerpts = sorted(
            examples_df.select("doc_id", "label", "fold", excerpt_col).collect()
        )
        train_sets = (
            [row for row in excerpts if row.fold != fold] for fold in range(_FOLDS + 1)
        )
        dict_pairs = (
            _train_dictionaries(rows, codes, dictionary_bytes)
            for rows, codes in zip(train_sets, vocabularies)
        )
        *fold_dicts, final_dicts = (
            CompressionDictionaries(*pair, window_words) for pair in dict_pairs
        )
        fold_gain_cols = [
            map_texts(
                F.when(F.col("fold") == fold, F.col("text")),
                partial(_gains_to_arrow, dicts),
                "array<bigint>",
            )
            for fold, dicts in enumerate(fold_dicts)
        ]
        out_of_fold_gains = F.get(F.array(*fold_gain_cols), F.col("fold").cast("int"))
        calibration_rows = sorted(
            examples_df.select("doc_id", "label", out_of_fold_gains).collect()
        )

    is_toxic = np.array([label for _, label, _ in calibration_rows], bool)
    gains = np.array(
        [histogram for _, _, histogram in calibration_rows], np.int64
    ).reshape(-1, _GAIN_LEVELS)
    return ToxicityModel(final_dicts, *_calibrate(gains, is_toxic, class_counts))


def _hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Encode each text as two 64-bit hash codes per lowercased word: one for its prefix and one for the full word."""
    characters = CodePointBatch(texts)
    words = characters.runs(
        in_category("L", "M", "N").take(characters.codes), lower_case()
    )
    stem_hashes = np.zeros_like(words.hashes)
    for offset, multiplier in enumerate(hash_multipliers(_STEM_LENGTH)):
        indices = words.starts + offset
        stem_hashes += (
            lower_case().take(characters.codes.take(indices, mode="clip"))
            * (indices < words.ends)
            * multiplier
        )
    return np.split(
        np.column_stack([splitmix64(stem_hashes), words.hashes]).ravel().view(np.int64),
        2 * words.bounds[1:-1],
    )


def _count_codes(examples_df: DataFrame) -> DataFrame:
    """Return ``(code, toxic, ordinary)`` with arrays of per-fold counts, capped at two occurrences per document."""

    def extract_capped_codes(texts: list[bytes]) -> pa.Array:
        sorted_codes = map(np.sort, _hash_words(texts))
        capped_codes = [
            np.concatenate([codes[:2], codes[2:][codes[2:] != codes[:-2]]])
            for codes in sorted_codes
        ]
        bounds = offsets([len(codes) for codes in capped_codes])
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.concatenate(capped_codes)
        )

    def count_per_fold(label: bool) -> Column:
        return F.array(
            *(
                F.count_if((F.col("label") == label) & (F.col("fold") == fold))
                for fold in range(_FOLDS)
            )
        )

    codes_df = examples_df.select(
        "label",
        "fold",
        F.explode(map_texts("text", extract_capped_codes, "array<bigint>")).alias(
            "code"
        ),
    )
    return codes_df.groupBy("code").agg(
        count_per_fold(True).alias("toxic"), count_per_fold(False).alias("ordinary")
    )


def _select_discriminative_codes(
    uses: DataFrame, left_out: int
) -> dict[bool, np.ndarray]:
    """Return the discriminative codes for toxic (True) and non-toxic (False) text, holding out fold ``left_out``."""
    train_folds = [fold for fold in range(_FOLDS) if fold != left_out]
    n_toxic, n_ordinary = (
        sum(F.col(name)[fold] for fold in train_folds) for name in ("toxic", "ordinary")
    )
    total_toxic, total_ordinary = (
        total or 1 for total in uses.agg(F.sum(n_toxic), F.sum(n_ordinary)).first()
    )

    def compute_g_term(observed: Column, total: int) -> Column:
        expected = (n_toxic + n_ordinary) * (total / (total_toxic + total_ordinary))
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    rates = n_toxic / total_toxic, n_ordinary / total_ordinary
    g_statistic = compute_g_term(n_toxic, total_toxic) + compute_g_term(
        n_ordinary, total_ordinary
    )
    # A code that appears in only one fold may come from a single text and its duplicates.
    n_folds_with_code = sum(
        F.sign(F.col("toxic")[fold] + F.col("ordinary")[fold]) for fold in train_folds
    )
    meets_min_lift = F.greatest(*rates) >= _LEAST_LIFT * F.least(*rates)
    selected_df = uses.filter(
        (g_statistic >= _LEAST_EVIDENCE) & meets_min_lift & (n_folds_with_code > 1)
    )
    codes, is_toxic = (
        column.to_numpy()
        for column in selected_df.select("code", rates[0] > rates[1]).toArrow().columns
    )
    return {label: codes[is_toxic == label] for label in (True, False)}


def _extract_excerpts(typical: np.ndarray, texts: list[bytes]) -> pa.Array:
    """Filter each text to the codes in ``typical`` and deduplicate them, keeping the first occurrence."""
    selected_codes = set(typical.tolist())
    deduplicated = (
        dict.fromkeys(filter(selected_codes.__contains__, codes.tolist()))
        for codes in _hash_words(texts)
    )
    return pa.array(
        [np.fromiter(codes, np.int64).tobytes() for codes in deduplicated], pa.binary()
    )


def _train_dictionaries(
    excerpts: list, vocabulary: dict[bool, np.ndarray], size: int
) -> list[bytes]:
    dictionaries = []
    for label, selected_codes in vocabulary.items():
        texts = (
            np.frombuffer(row.excerpt, np.int64)
            for row in excerpts
            if row.label == label and row.excerpt
        )
        samples = [
            sample
            for codes in texts
            if (sample := codes[np.isin(codes, selected_codes)].tobytes())
        ]
        dictionaries.append(_train_dictionary(samples, size) if samples else b"")
    return dictionaries


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    # The trainer requires a minimum number of samples. Uniform oversampling does not change what it selects.
    oversampled = samples * math.ceil(_MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(
        size, oversampled, k=32, d=8, f=22, split_point=1.0
    ).as_bytes()


@lru_cache(maxsize=2 * _FOLDS)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Faster strategies skip ahead in unmatched regions and would miss single-word matches.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=3,
        hash_log=17,
        chain_log=16,
        write_dict_id=False,
    )
    # Load as raw content: a trained dictionary's entropy tables would shorten every window by a byte or two.
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _gains_to_arrow(
    dictionaries: CompressionDictionaries, texts: list[bytes]
) -> pa.Array:
    return pa.array(dictionaries.gains(texts).tolist())


def _build_features(gains: np.ndarray, least_gain: int) -> np.ndarray:
    """Build logistic regression features from each text's length and the total gain of its flagged windows."""
    total_gain = gains[:, least_gain:] @ np.arange(least_gain, _GAIN_LEVELS)
    n_windows = gains.sum(axis=1)
    length = n_windows + 2
    return np.column_stack(
        [
            np.ones(len(gains)),
            np.log1p(total_gain / 8),
            np.log1p(total_gain / length),
            np.log(length),
        ]
    )


def _calibrate(
    gains: np.ndarray, is_toxic: np.ndarray, class_counts: dict[bool, int]
) -> tuple[int, tuple[float, ...]]:
    """Return the window gain threshold and coefficients that minimize log loss."""
    if is_toxic.all() or not is_toxic.any():
        return _GAIN_LEVELS, (
            math.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 0.5)),
            0.0,
            0.0,
            0.0,
        )
    weights = logistic.class_prior_weights(
        is_toxic, class_counts[True], class_counts[False]
    )
    candidates = []
    for threshold in range(1, _GAIN_LEVELS // 3):
        features = _build_features(gains, threshold)
        coefficients = logistic.fit(features, is_toxic, weights)
        loss = logistic.log_loss(features @ coefficients, is_toxic, weights)
        candidates.append((loss, threshold, tuple(coefficients.tolist())))
    return min(candidates)[1:]
