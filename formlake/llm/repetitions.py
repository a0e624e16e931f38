"""Detection of maximal repetitions (runs) of any period in a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from formlake.llm.batches import bisect_counts, offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_BATCH_PROBES = 1 << 14


def find_repetitions(text: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, period)`` for each maximal run that is at least twice as long as its minimal period.

    The first period of a run always covers an offset that is a multiple of the period, so only those offsets are
    probed: about ``n log n`` in total. Each match is extended in both directions by binary search on rolling hashes.
    """
    size = len(text)
    if len(set(text)) == size:
        return
    code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    powers = np.full(size, _HASH_BASE, np.uint64)
    sums = np.zeros(size + 1, np.uint64)
    np.multiply(powers.cumprod(out=powers), code_points, out=sums[1:])
    sums.cumsum(out=sums)

    def differs(pos: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Return whether the ``length`` characters at ``pos`` hash differently from those one period later."""
        return (sums[pos + length] - sums[pos]) * powers[period - 1] != sums[
            pos + period + length
        ] - sums[pos + period]

    def find_runs_at(pos: np.ndarray, period: np.ndarray) -> list[list[int]]:
        # Only the first probe in each run needs to be extended.
        is_first = (pos == 0) | differs((pos - period).clip(0), period, period)
        pos, period = pos[is_first], period[is_first]
        zeros = np.zeros_like(pos)
        left = bisect_counts(
            lambda length: differs(pos - length, length, period),
            zeros,
            0,
            np.minimum(pos, period),
        )
        right = bisect_counts(
            lambda length: differs(pos, length, period), zeros, 0, size - pos - period
        )
        runs = np.column_stack([pos - left, pos + period + right, period])[
            left + right >= period
        ]
        return runs[
            np.unique(runs[:, 0] * (size + 1) + runs[:, 1], return_index=True)[1]
        ].tolist()

    probe_offsets = offsets((size - 1) // np.arange(1, size // 2 + 1))
    for batch_start in range(0, probe_offsets[-1], _MAX_BATCH_PROBES):
        probe_ids = np.arange(
            batch_start, min(batch_start + _MAX_BATCH_PROBES, probe_offsets[-1])
        )
        periods = np.searchsorted(probe_offsets, probe_ids, "right")
        positions = (probe_ids - probe_offsets[periods - 1]) * periods
        is_match = code_points[positions] == code_points[positions + periods]
        for start, end, period in find_runs_at(positions[is_match], periods[is_match]):
            is_minimal_period = (
                text.find(text[start : start + period], start + 1, end)
                == start + period
            )
            if is_minimal_period and text.startswith(text[start + period : end], start):
                yield start, end, period
