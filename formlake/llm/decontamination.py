"""Fuzzy matching of benchmark items in documents, allowing a few word substitutions, insertions or deletions.

Texts are tokenised into lower-case runs of letters and digits, so spacing and punctuation are ignored. In scripts
written without spaces, every character counts as a word. A *passage* of a document matches an item if their
word-level edit distance is within the tolerance.

Long items are split into segments; in any match, at least one segment is within the same edit rate. Segments are
bucketed by size, and a window of each size slides over every document and its leading padding. Windows that share
too few bigrams with the segments in their bucket can't match and are skipped. The rest are embedded and looked up
(:mod:`formlake.llm.cgk`), and each candidate is verified by its exact edit distance to the whole item. The index is
broadcast, so the corpus is only scanned and its texts are never shuffled or written.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm import cgk
from formlake.llm.batches import (
    CodePointBatch,
    TextSpans,
    in_category,
    lower_case,
    map_texts,
    ranges,
    encode_utf8,
)
from formlake.operators.relational import union_all, with_column_evaluated_once
from formlake.scratch import Scratch

# Unicode blocks for Thai and Lao, Myanmar, Khmer, Japanese kana and CJK ideographs.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)

_HIT = pa.struct(
    {
        **dict.fromkeys(("start", "item_id", "end", "edits"), pa.int64()),
        "is_phrase": pa.bool_(),
    }
)
_HITS = "array<struct<start bigint, item_id bigint, end bigint, edits bigint, is_phrase boolean>>"
_SIZE_BUCKET_RATIO = 1.2
_PADDING_WORD_HASH = 0xD1B54A32D192ED03


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching.

    The maximum edit distance is ``edit_percent`` of an item's word count. At that distance, at least ``recall`` of
    the passages are found, wherever the edits occur. Recall is higher for closer matches, and exact matches are always
    found. An item shorter than ``min_words`` may be a common phrase, so its matches are reported separately.
    ``part_words`` is the segment size used to index long items and does not affect what counts as a match.
    """

    edit_percent: int = 15
    recall: float = 0.99
    min_words: int = 5
    part_words: int = 80

    def __post_init__(self):
        if not (
            0 <= self.edit_percent <= 30
            and 0 < self.recall < 1
            and self.part_words >= 8
        ):
            raise ValueError(
                "Needs edit_percent up to 30, recall between 0 and 1, and part_words of at least 8"
            )

    def edits(self, n_words: int) -> int:
        return n_words * self.edit_percent // 100


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, with the ``passages`` and ``phrases`` that match ``benchmark``.

    Phrases are matches of very short items. Both are arrays of ``(item_id, start, end, edits)`` with end-exclusive
    code point offsets, sorted by start and item. Of overlapping matches for one item, the one with the fewest edits is
    kept, with ties broken by earliest end. Each text is searched independently and in full; null and empty texts match
    nothing. Duplicate documents are preserved, duplicate items are deduplicated, and an item without an id is reported
    with a null id. Other columns stay inside ``doc`` whatever their names, and either input may be empty.

    Each index holds about ``index_bytes`` of items. A larger benchmark is sharded, with one corpus scan per shard.
    Scans before the last materialise only their hits, keyed by text digest, and these are joined to the documents once.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("bigint"), encode_utf8("text").alias("text")
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text") + 8)).first()[0] or 1) / index_bytes
    )
    nested_df = docs.select(F.struct("*").alias("doc"))
    scratch = Scratch(spark, "passages")
    digest = F.unhex(F.sha2(encode_utf8("doc.text"), 256)).alias("digest")

    def broadcast_index(shard_id: int) -> Broadcast:
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return spark.sparkContext.broadcast(
            BenchmarkIndex(shard_df.collect(), tolerance)
        )

    def search_docs(index: Broadcast) -> DataFrame:
        return with_column_evaluated_once(
            nested_df,
            "hits",
            map_texts("doc.text", lambda texts: index.value.search(texts), _HITS),
        )

    shard_hits = []
    for index in map(broadcast_index, range(n_shards - 1)):
        shard_hits.append(
            scratch.keep(
                search_docs(index)
                .filter(F.size("hits") > 0)
                .select(digest, "hits")
                .distinct()
            )
        )
        index.destroy()
    hits_df = search_docs(broadcast_index(n_shards - 1))
    if shard_hits:
        merged_df = (
            union_all(shard_hits)
            .groupBy("digest")
            .agg(F.flatten(F.collect_list("hits")).alias("earlier"))
        )
        hits_df = hits_df.select("*", digest).join(
            scratch.keep(merged_df), "digest", "left"
        )
        hits_df = hits_df.withColumn(
            "hits", F.concat("hits", F.coalesce("earlier", F.array()))
        )

    def select_hits(is_phrase: bool) -> Column:
        hits = F.filter(F.sort_array("hits"), lambda hit: hit.is_phrase == is_phrase)
        fields = "item_id", "start", "end", "edits"
        return F.transform(
            hits, lambda hit: F.struct(*(hit[name].alias(name) for name in fields))
        )

    return hits_df.select(
        "doc", select_hits(False).alias("passages"), select_hits(True).alias("phrases")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`with_benchmark_matches` finds a passage. Phrase matches are ignored."""
    return (
        with_benchmark_matches(docs, benchmark, tolerance)
        .filter(F.size("passages") == 0)
        .select("doc.*")
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    edits: int
    is_phrase: bool


class _ItemSegment(NamedTuple):
    """A slice of ``words`` starting at ``offset`` in the item at index ``number``."""

    number: int
    offset: int
    words: np.ndarray
    edits: int


class BenchmarkIndex:
    """A search index over the ``(item_id, text)`` pairs of a benchmark."""

    def __init__(
        self, items: list[tuple[int | None, bytes]], tolerance: MatchTolerance
    ):
        _, words = _words([text for _, text in items])
        self.items = []
        segments_by_size = defaultdict(list)
        for (item_id, _), item_words in zip(
            items, np.split(words.hashes, words.bounds[1:-1])
        ):
            if len(item_words):
                for positions in np.array_split(
                    np.arange(len(item_words)),
                    math.ceil(len(item_words) / tolerance.part_words),
                ):
                    segment = _ItemSegment(
                        len(self.items),
                        int(positions[0]),
                        item_words[positions],
                        tolerance.edits(len(positions)),
                    )
                    segments_by_size[
                        int(math.log(len(positions), _SIZE_BUCKET_RATIO))
                    ].append(segment)
                self.items.append(
                    _BenchmarkItem(
                        item_id,
                        item_words,
                        tolerance.edits(len(item_words)),
                        len(item_words) < tolerance.min_words,
                    )
                )
        self.classes = [
            _SizeBucket(segments, tolerance.recall)
            for segments in segments_by_size.values()
        ]

    def search(self, texts: list[bytes]) -> pa.Array:
        """Return the list of hits for each text."""
        characters, words = _words(texts)
        hits = [set() for _ in texts]
        for text_idx, item, low, high in self._regions(words):
            for start, stop, edits in find_closest_passages(
                item.words, words.hashes[low:high], item.edits
            ):
                char_start, char_end = (
                    words.starts[low + start],
                    words.ends[low + stop - 1],
                ) - characters.bounds[text_idx]
                hits[text_idx].add(
                    (char_start, item.item_id, char_end, edits, item.is_phrase)
                )
        return pa.array([list(text_hits) for text_hits in hits], pa.list_(_HIT))

    def _regions(
        self, words: TextSpans
    ) -> Iterator[tuple[int, _BenchmarkItem, int, int]]:
        """Yield the ranges of ``words`` around the index hits for each text and item, merging overlapping ranges."""
        # Padding keeps a window from crossing into another text, and lets it align with a passage missing its start.
        padding = max((bucket.span for bucket in self.classes), default=0)
        shifts = padding * np.arange(1, len(words.bounds))
        positions = np.arange(len(words.hashes)) + shifts[words.owners()]
        padded = np.full(
            len(positions) + padding * len(words.bounds), _PADDING_WORD_HASH, np.uint64
        )
        padded[positions] = words.hashes
        in_same_text = np.diff(positions) == 1
        ngrams = {
            1: (words.hashes, positions),
            2: (
                _hash_ngrams(words.hashes, 2)[in_same_text],
                positions[:-1][in_same_text],
            ),
        }

        candidate_starts = defaultdict(set)
        text_ends = words.bounds[1:] + shifts
        for bucket in self.classes:
            for segment, start in bucket.candidates(padded, *ngrams[bucket.gram_words]):
                text_idx = text_ends.searchsorted(start, "right")
                candidate_starts[text_idx, segment.number].add(
                    start - shifts[text_idx] - segment.offset
                )
        for (text_idx, item_idx), starts in candidate_starts.items():
            item, (text_start, text_stop), regions = (
                self.items[item_idx],
                words.bounds[text_idx : text_idx + 2],
                [],
            )
            for start in sorted(starts):
                low, high = max(start - 2 * item.edits, text_start), min(
                    start + len(item.words) + 2 * item.edits, text_stop
                )
                regions.append(
                    (
                        regions.pop()[0] if regions and low < regions[-1][1] else low,
                        high,
                    )
                )
            yield from (
                (text_idx, item, low, high) for low, high in regions if low < high
            )


class _SizeBucket:
    """Segments of similar word count, indexed with a window as wide as the shortest segment."""

    def __init__(self, parts: list[_ItemSegment], recall: float):
        self.parts = parts
        width = min(len(segment.words) for segment in parts)
        edits = max(segment.edits for segment in parts)
        self.index = cgk.WindowIndex(
            [segment.words for segment in parts],
            width,
            cgk.walks_for(width, edits, recall),
        )
        # Use bigrams, or unigrams for single-word segments. An edit breaks at most two n-grams, so a match retains at
        # least `grams_kept` of them within `span` words.
        self.gram_words = min(width, 2)
        self.grams_kept = min(
            len(segment.words) + 1 - self.gram_words - 2 * segment.edits
            for segment in parts
        )
        self.span = max(len(segment.words) + segment.edits for segment in parts)
        ngrams = np.concatenate(
            [_hash_ngrams(segment.words, self.gram_words) for segment in parts]
        )
        self.shift = np.uint64(58 - len(ngrams).bit_length())
        self.known_grams = np.zeros(1 << (64 - int(self.shift)), bool)
        self.known_grams[ngrams >> self.shift] = True

    def candidates(
        self, words: np.ndarray, ngrams: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[_ItemSegment, int]]:
        """Yield ``(segment, start)`` for the windows of ``words`` that share an LSH key with a segment.

        ``positions`` holds the offset of each of ``ngrams``. A window is embedded only if enough of the segments'
        n-grams follow its start for a match to begin there.
        """
        hit_positions = positions[
            self.known_grams.take((ngrams >> self.shift).view(np.int64))
        ]
        last_hit_positions = hit_positions[self.grams_kept - 1 :]
        max_starts = hit_positions[: len(last_hit_positions)]
        min_starts = np.maximum(
            last_hit_positions + self.gram_words - self.span,
            np.concatenate([[0], max_starts + 1])[:-1],
        )
        starts = ranges(min_starts, (max_starts - min_starts + 1).clip(0))
        for segment_idx, start in (
            self.index.candidates(words, starts) if len(starts) else ()
        ):
            yield self.parts[segment_idx], start


def find_closest_passages(
    item_words: np.ndarray, words: np.ndarray, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return ``(start, stop, edits)`` for the best non-overlapping passages within ``max_edits`` of ``item_words``.

    Computes the edit distance table row by row, allowing a match to start anywhere in ``words``. Each cell is packed
    as ``edits * radix + start``.
    """
    radix = len(words) + 1
    row = np.arange(radix)
    insertion_costs = np.arange(radix) * radix
    for word in item_words:
        next_row = row + radix
        np.minimum(next_row[1:], row[:-1] + radix * (words != word), out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
        if row.min() // radix > max_edits:
            return []
    edits, starts = np.divmod(row, radix)
    covered, passages = np.zeros(radix, bool), []
    for stop in sorted(
        np.flatnonzero(edits <= max_edits).tolist(), key=edits.__getitem__
    ):
        if not covered[starts[stop] : stop].any():
            covered[starts[stop] : stop] = True
            passages.append((int(starts[stop]), stop, int(edits[stop])))
    return passages


@cache
def _unspaced_script_mask() -> np.ndarray:
    mask = np.zeros_like(in_category("L"))
    for first, last in UNSPACED_SCRIPTS:
        mask[first : last + 1] = True
    return mask


def _words(texts: list[bytes]) -> tuple[CodePointBatch, TextSpans]:
    characters = CodePointBatch(texts)
    is_word_char = in_category("L", "M", "N").take(characters.codes)
    is_unspaced = _unspaced_script_mask().take(characters.codes)
    return characters, characters.runs(is_word_char, lower_case(), is_unspaced)


def _hash_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    return (
        words if size == 1 else words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    )
