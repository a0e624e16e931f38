"""A wavelet matrix for rank (count a symbol before a position) and select (find its n-th occurrence) queries.

Each level stores one bit of every symbol, most significant first, and stably partitions the symbols for the next level
with zeros before ones (Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015). Mapping a position down the levels
takes one popcount per level, and equal symbols end up contiguous. All queries are vectorised over arrays.
"""

from __future__ import annotations

import numpy as np

from formlake.llm.batches import bisect_counts, offsets


class BitVector:
    """A bit vector packed into 64-bit words, with the cumulative count of set bits before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each of ``positions``."""
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        ones = self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )
        return ones if bit else positions - ones

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``.

        Prefix counts locate the word, and a binary search of six rank queries finds the offset within it.
        """
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        start = 64 * (np.searchsorted(prefix_counts[:-1], ranks, "right") - 1)
        return bisect_counts(
            lambda positions: self.rank(bit, positions), ranks, start, start + 63
        )


class WaveletMatrix:
    """A rank/select index over ``symbols`` less than ``2 ** depth``, using two bits per symbol per level."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(depth)):
            bits = (symbols & (1 << shift)).astype(bool)
            self._levels.append((shift, BitVector(bits)))
            if shift:
                symbols = np.concatenate(
                    [symbols.compress(~bits), symbols.compress(bits)]
                )
        self._firsts = [
            self._descend(symbol, np.zeros(1, np.int64))[0]
            for symbol in range(1 << depth)
        ]

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each of ``positions``."""
        return self._descend(symbol, positions) - self._firsts[symbol]

    def select(self, symbol: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``symbol`` with the given zero-based ``ranks``.

        Each rank must be less than the symbol's total count.
        """
        positions = self._firsts[symbol] + ranks
        for shift, level in reversed(self._levels):
            bit = symbol >> shift & 1
            positions = level.select(bit, positions - bit * level.zeros)
        return positions

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            bit = symbol >> shift & 1
            positions = level.rank(bit, positions) + bit * level.zeros
        return positions
