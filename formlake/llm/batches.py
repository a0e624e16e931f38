"""Utilities for running NumPy code over a text column in batches bounded by byte size."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from formlake.session import apply_defaults
from formlake.shipping import ship_library

# Spark's default batch sizes assume rows of a few dozen bytes. With a full document per row, a Python worker's
# input and output buffers would grow to hundreds of megabytes, and that memory is never released.
WIDE_ROW_SPARK_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2MB",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

_BATCH_BYTES = 1 << 19


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the library to the Python workers and configure small batches for document-sized rows."""
    ship_library(spark)
    apply_defaults(spark, WIDE_ROW_SPARK_DEFAULTS)


def encode_utf8(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split binary ``texts`` into slices of about ``target_bytes``. Individual texts are never split."""
    start_offsets = offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(np.diff(start_offsets // target_bytes, prepend=-1)),
        len(texts),
    ]
    return (texts[start:stop] for start, stop in zip(bounds, bounds[1:]))


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """Iterate over binary ``texts`` in lists small enough to fit in the CPU cache."""
    return (batch.to_pylist() for batch in slices(texts, _BATCH_BYTES))


def map_texts(
    text: Column | str, batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of full texts in an Arrow UDF, producing one ``return_type`` value per text."""
    configure_text_processing(SparkSession.active())

    def process_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(process_batches, return_type)(encode_utf8(text))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` in order."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def bisect_counts(
    count_before: Callable[[np.ndarray], np.ndarray], rank: np.ndarray, low, high
) -> np.ndarray:
    """Binary search ``[low, high]`` for the position of the item with the given zero-based ``rank``.

    Returns the last position with at most ``rank`` items before it, or ``high`` if there are too few items.
    """
    low, high = (np.broadcast_to(bound, rank.shape) for bound in (low, high))
    while (low < high).any():
        mid = (low + high + 1) >> 1
        exceeds_rank = count_before(mid) > rank
        low, high = np.where(exceeds_rank, low, mid), np.where(
            exceeds_rank, mid - 1, high
        )
    return low


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a deterministic pseudo-random permutation of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic multipliers that make a sum of hashes order-sensitive."""
    return splitmix64(np.arange(count)) | np.uint64(1)


@cache
def _unicode_categories() -> np.ndarray:
    return np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S2"
    )


@cache
def in_category(*prefixes: str) -> np.ndarray:
    """Return a mask over all code points, true where the Unicode category starts with one of ``prefixes``."""
    return np.logical_or.reduce(
        [
            np.char.startswith(_unicode_categories(), prefix.encode())
            for prefix in prefixes
        ]
    )


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table mapping each code point to a single lowercase code point, so offsets are preserved."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(in_category("Lu", "Lt"))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


class TextSpans(NamedTuple):
    """Word or line spans in a batch. Text ``i`` has the spans at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the spans selected by ``mask`` in each text."""
        return np.diff(offsets(mask)[self.bounds])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the sliding window of ``size`` spans starting at each span, truncated at the end of its text.

        Returns the hashes and a mask of the full-length windows.
        """
        remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.hashes)
        )
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        hash_sums = np.zeros_like(self.hashes)
        for offset, multiplier in enumerate(hash_multipliers(size)):
            hash_sums += (
                padded[offset : offset + len(hash_sums)]
                * multiplier
                * (remaining > offset)
            )
        return splitmix64(hash_sums), remaining >= size


class CodePointBatch:
    """A batch of texts stored as a flat array of code points, with a newline after each text."""

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        self.codes = np.frombuffer(
            "\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = offsets([len(text) + 1 for text in decoded])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the code points selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    def not_blank(self) -> np.ndarray:
        """Return a mask that excludes ASCII whitespace (space, and tab through carriage return)."""
        return (self.codes != 0x20) & ((self.codes < 0x09) | (self.codes > 0x0D))

    def runs(
        self,
        mask: np.ndarray,
        charmap: np.ndarray | None = None,
        isolate: np.ndarray | None = None,
    ) -> TextSpans:
        """Return the contiguous spans of code points selected by ``mask``, which must exclude newlines.

        A code point also selected by ``isolate`` forms its own span. Each span is hashed to 64 bits, after applying
        the optional translation table ``charmap``.
        """
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        if isolate is not None and isolate.any():
            split_points = (
                np.flatnonzero(mask[:-1] & mask[1:] & (isolate[:-1] | isolate[1:])) + 1
            )
            edges = np.sort(np.concatenate([edges, split_points, split_points]))
        starts, ends = edges[::2], edges[1::2]
        lengths = ends - starts
        codes = self.codes[mask] if charmap is None else charmap.take(self.codes[mask])
        terms = hash_multipliers(lengths.max(initial=0)).take(ranges(0, lengths))
        terms *= codes + np.uint32(1)
        hashes = splitmix64(np.add.reduceat(terms, offsets(lengths)[:-1]))
        return TextSpans(starts, ends, hashes, np.searchsorted(starts, self.bounds))
