"""An LSH index that finds word sequences within a small edit distance by embedding them in Hamming space.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits
the current word, then stays or advances according to a random bit that depends only on the step and the word.
Walks over two similar sequences diverge at an edit and quickly realign, so their embeddings differ in few
positions. Sampling a few positions of the embedding then gives a locality-sensitive hash (Zhang and Zhang,
"EmbedJoin", 2017), which is repeated with independent walks until the target recall is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from formlake.llm.batches import hash_multipliers, offsets, ranges, splitmix64

TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 3

# Edits may be scattered across a window or clustered in one part of it.
_EDIT_PATTERNS = ("scattered", "head", "middle", "tail")
_TRIALS = 600
_MAX_BATCH_CELLS = 1 << 21


def embed(
    words: np.ndarray, starts: np.ndarray, width: int, walks: range
) -> np.ndarray:
    """Return the CGK embeddings of the ``width``-word windows at ``starts``, indexed by step, walk and start.

    ``words`` are 64-bit hashes. Each walk takes ``2 * width`` steps and emits zeros once it is past its window.
    """
    multipliers = splitmix64(
        (np.array(walks) << 32) + np.arange(2 * width)[:, None]
    ) | np.uint64(1)
    windows = np.zeros((len(starts), width + 1), np.uint64)
    windows[:, :width] = words.take(starts[:, None] + np.arange(width), mode="clip")
    positions = np.tile(np.arange(len(starts)) * (width + 1), (len(walks), 1))
    embeddings = np.empty((2 * width, *positions.shape), np.uint64)
    for step_output, multiplier in zip(embeddings, multipliers):
        windows.take(positions, out=step_output, mode="clip")
        # Advance if the product's top bit is set. It is 0 for the zero padding after a window, so the walk stops there.
        positions += (step_output * multiplier[:, None]).view(np.int64) < 0
    return embeddings


def compute_lsh_keys(
    words: np.ndarray, starts: np.ndarray, width: int, walks: range
) -> np.ndarray:
    """Compute an LSH key for each hash table of each walk (rows) and each of ``starts`` (columns)."""
    embeddings = embed(words, starts, width, walks)
    table_ids = np.arange(walks.start * TABLES_PER_WALK, walks.stop * TABLES_PER_WALK)
    keys = np.repeat(splitmix64(table_ids)[:, None], len(starts), axis=1)

    def draw_offsets(draw_idx: int) -> np.ndarray:
        return (
            splitmix64(table_ids * (SAMPLES_PER_TABLE + 1) + draw_idx)
            % np.uint64(width)
        ).astype(np.int64)

    # Each table samples from half of the embedding, so some tables avoid any given burst of edits. Samples are
    # stratified within that half, so they rarely land on the same word.
    for sample_idx, multiplier in enumerate(hash_multipliers(SAMPLES_PER_TABLE)):
        steps = (
            draw_offsets(SAMPLES_PER_TABLE)
            + (width * sample_idx + draw_offsets(sample_idx)) // SAMPLES_PER_TABLE
        )
        keys += (
            embeddings[steps, table_ids // TABLES_PER_WALK - walks.start] * multiplier
        )
    return keys


@cache
def walks_for(width: int, edits: int, recall: float) -> int:
    """Estimate the walks needed for ``recall`` of the passages with ``edits`` edits to share a key with their original.

    The theoretical bounds are too loose to be useful, so this runs a simulation and takes the worst-case edit pattern.
    The allowed miss rate is halved to account for sampling error.
    """
    return max(
        _estimate_required_walks(pattern, width, edits, (1 - recall) / 2)
        for pattern in _EDIT_PATTERNS
    )


def _estimate_required_walks(
    pattern: str, width: int, edits: int, max_miss_rate: float
) -> int:
    rng = np.random.default_rng(width)
    # Each trial gets unique words: leading context, the passage, trailing context, and spare words to insert.
    trial_words = np.arange(_TRIALS * (width + 3 * edits)).reshape(_TRIALS, -1)
    positions, edit_types = (
        rng.integers(n_choices, size=(_TRIALS, edits)) for n_choices in (width, 3)
    )
    if pattern != "scattered":
        max_start = width - edits
        burst_starts = {
            "head": 0,
            "middle": rng.integers(max_start + 1, size=(_TRIALS, 1)),
            "tail": max_start,
        }[pattern]
        positions, edit_types = np.broadcast_arrays(
            burst_starts + np.arange(edits), edit_types[:, :1]
        )

    # The search slides over every position, but only rely on the windows aligned with the passage's start and end.
    start_aligned, end_aligned = [], []
    for words, trial_positions, trial_types in zip(
        trial_words.tolist(), np.sort(positions).tolist(), edit_types.tolist()
    ):
        start = end = edits
        for position, edit_type in zip(reversed(trial_positions), trial_types):
            n_deleted = edit_type != 0
            n_inserted = edit_type != 1
            words[start + position : start + position + n_deleted] = [
                words.pop()
            ] * n_inserted
            end += n_inserted - n_deleted
        start_aligned.append(words[start : start + width])
        end_aligned.append(words[end : end + width])

    windows = [
        splitmix64(np.ravel(words))
        for words in (trial_words[:, edits : edits + width], start_aligned, end_aligned)
    ]
    missed, n_walks = np.arange(_TRIALS) * width, 0
    while len(missed) > max_miss_rate * _TRIALS:
        keys, *edited_keys = (
            compute_lsh_keys(words, missed, width, range(n_walks, n_walks + 2))
            for words in windows
        )
        missed, n_walks = missed[~(keys == edited_keys).any(axis=(0, 1))], n_walks + 2
    return n_walks


class WindowIndex:
    """An LSH index over the first ``width`` words of each of ``sequences``."""

    def __init__(self, sequences: list[np.ndarray], width: int, n_walks: int):
        self.width, self.walks = width, range(n_walks)
        starts = offsets([len(words) for words in sequences])[:-1]
        keys = np.hstack(
            [keys for _, keys in self._keys(np.concatenate(sequences), starts)]
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = (order % len(sequences)).astype(np.int32)
        # Most probes miss, so prefilter on the key's leading bits to skip the binary search.
        self.shift = np.uint64(60 - len(keys).bit_length())
        self.occupied = np.zeros(1 << (64 - int(self.shift)), bool)
        self.occupied[self.keys >> self.shift] = True

    def candidates(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(sequence_id, start)`` for the windows of ``words`` that share a key with an indexed window."""
        for batch_starts, keys in self._keys(words, starts):
            probes = np.flatnonzero(
                self.occupied.take((keys >> self.shift).view(np.int64))
            )
            low, high = (
                np.searchsorted(self.keys, keys.take(probes), side)
                for side in ("left", "right")
            )
            sequence_ids = self.owners[ranges(low, high - low)]
            hit_starts = batch_starts[probes % len(batch_starts)].repeat(high - low)
            yield from set(zip(sequence_ids.tolist(), hit_starts.tolist()))

    def _keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(_MAX_BATCH_CELLS // (2 * self.width * len(self.walks)), 1)
        for batch_starts in np.split(
            starts, range(batch_size, len(starts), batch_size)
        ):
            yield batch_starts, compute_lsh_keys(
                words, batch_starts, self.width, self.walks
            )
