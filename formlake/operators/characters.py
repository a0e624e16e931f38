"""Audit and remove characters in answers that cause problems in downstream systems."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"

_LAST_THREE_BYTE_CODEPOINT = 0xFFFF
_MAX_BATCH_BYTES = 4 << 20

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def remove_characters(
    answers: DataFrame, characters: str = ZERO_WIDTH_SPACE
) -> DataFrame:
    """Remove all of ``characters`` from each answer and report the count in ``removed``."""
    cleaned = F.col("answer")
    for character in dict.fromkeys(characters):
        cleaned = F.replace(cleaned, F.lit(character), F.lit(""))
    removed_count = F.coalesce(
        F.char_length("answer") - F.char_length(cleaned), F.lit(0)
    )
    return answers.select("id", cleaned.alias("answer"), removed_count.alias("removed"))


def _count_codepoints(answers: pa.RecordBatch) -> pa.RecordBatch:
    """Count the code points in a batch of answers, which must be sorted by id."""
    texts = answers["answer"]
    codepoints = np.frombuffer(
        "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    row_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    pair_keys, pair_counts = np.unique(
        codepoints.astype(np.int64) * len(texts) + row_indices, return_counts=True
    )
    unique_codepoints, starts, answer_counts = np.unique(
        pair_keys // len(texts), return_index=True, return_counts=True
    )
    return pa.record_batch(
        {
            "point": unique_codepoints,
            "occurrences": np.add.reduceat(pair_counts, starts),
            "answer_count": answer_counts,
            "first_id": answers["id"].take(pair_keys[starts] % len(texts)),
        }
    )


def _count_codepoints_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        num_chunks = 1 + batch.nbytes // _MAX_BATCH_BYTES
        chunk_size = max(1, -(-batch.num_rows // num_chunks))
        for start in range(0, batch.num_rows, chunk_size):
            yield _count_codepoints(batch.slice(start, chunk_size).sort_by("id"))


def codepoint_audit(answers: DataFrame) -> DataFrame:
    """Report the occurrence count, answer count and lowest answer id for each code point in use.

    Each task pre-aggregates its texts in batches, which avoids creating or shuffling a row per character.
    ``four_bytes`` flags the characters rejected by three-byte UTF-8 columns in SQL databases.
    """
    texts = answers.filter(F.col("answer") != "").select(
        "id", F.make_valid_utf8("answer").alias("answer")
    )
    partial_counts = texts.mapInArrow(
        _count_codepoints_in_batches,
        "point bigint, occurrences bigint, answer_count bigint, first_id string",
    )
    return partial_counts.groupBy(
        F.format_string("%04x", "point").alias("codepoint"),
        (F.col("point") > _LAST_THREE_BYTE_CODEPOINT).alias("four_bytes"),
    ).agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("answer_count").alias("answer_count"),
        F.min("first_id").alias("first_id"),
    )
