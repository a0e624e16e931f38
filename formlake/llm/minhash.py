"""Word shingles and their one-permutation MinHash signatures.

Each shingle is hashed once for the whole signature: the hash range is split into bins, and each bin
keeps its minimum (Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin copies the first
non-empty bin in its own random probe sequence (Shrivastava, "Optimal Densification for
Fast and Accurate Minwise Hashing", 2017). One byte is stored per bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from formlake.llm.batches import (
    CodePointBatch,
    map_texts,
    hash_multipliers,
    splitmix64,
    to_struct_array,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures and LSH parameters for near-duplicate detection.

    A text is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased;
    a shorter text is a single shingle. Two texts are near duplicates if their Jaccard similarity is at least
    ``percent`` percent. The number of bands, each of ``band_size`` bins, is chosen so that a pair exactly at the
    threshold shares no band with at most ``miss_probability``; this drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 6
    miss_probability: float = 1e-5

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_probability, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    @property
    def bins(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching bins: six standard deviations below the mean for a pair at the threshold."""
        threshold = self.percent / 100
        return self.bins * threshold - 6 * math.sqrt(
            self.bins * threshold * (1 - threshold)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of a text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def alike(self, intersection_size, left_size, right_size):
        """Return whether two sets meet the Jaccard threshold, given their sizes and intersection size."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def sign(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set and the MinHash ``signature``."""
        return map_texts(
            text, self._sign, "n_shingles bigint, digest binary, signature binary"
        )

    def buckets(self, signature: Column | str) -> Column:
        """Return an array with one LSH bucket hash per signature band."""
        starts = range(1, self.bins + 1, self.band_size)
        return F.array(
            *(
                F.xxhash64(F.lit(start), F.substring(signature, start, self.band_size))
                for start in starts
            )
        )

    def _sign(self, texts: list[bytes]) -> pa.Array:
        characters = CodePointBatch([text.lower() for text in texts])
        words = characters.runs(characters.not_blank())
        hashes, _ = words.windows(self.shingle_words)
        shingle_sets = []
        for start, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            ordered = np.sort(
                hashes[start:stop][: max(stop - start - self.shingle_words + 1, 1)]
            )
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )

        sizes = np.array([len(values) for values in shingle_sets])
        flat_hashes = np.concatenate(shingle_sets)
        bins = (
            (flat_hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).astype(np.int64)
        flat_bins = np.repeat(np.arange(len(shingle_sets)) * self.bins, sizes) + bins
        min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
        minima = np.zeros((len(shingle_sets), self.bins), np.uint64)
        filled = np.zeros((len(shingle_sets), self.bins), bool)
        minima.put(flat_bins[min_indices], flat_hashes[min_indices])
        filled.put(flat_bins[min_indices], True)
        _densify(minima, filled)

        # Small sets repeat the same values across many bins, so salt each bin before reducing it to a byte.
        signatures = splitmix64(minima + hash_multipliers(self.bins)).astype(np.uint8)
        return to_struct_array(
            n_shingles=sizes,
            digest=[xxhash.xxh3_128_digest(values) for values in shingle_sets],
            signature=[row.tobytes() for row in signatures],
        )


@cache
def _donor_bins(bins: int) -> np.ndarray:
    """Return the densification probe table, where row ``n`` holds each bin's donor for attempt ``n``."""
    return splitmix64(np.arange(bins * bins)).reshape(bins, bins).argsort(axis=0)


def _densify(minima: np.ndarray, filled: np.ndarray) -> None:
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probes in _donor_bins(minima.shape[1]):
        if not len(rows):
            return
        donors = probes[bins]
        found = filled[rows, donors]
        minima[rows[found], bins[found]] = minima[rows[found], donors[found]]
        rows, bins = rows[~found], bins[~found]
