"""Near-duplicate clustering with MinHash LSH, without materializing every pair in a bucket.

1. Documents with identical shingle sets are deduplicated, and only one representative is assigned to LSH buckets.
2. Each bucket is a star graph whose hub is its smallest id. A document's ``anchor`` is the hub with which it shares
   the most buckets, and that edge is verified on the full shingle sets. This resolves most clusters, however large.
3. Two members can be similar even if neither is similar to the hub. In buckets that still span several components,
   members outside the largest component (the probe side, ``visitors``) are compared with the other members (the
   build side, ``residents``). Signatures are compared in tiles of bounded size, and each probe row is routed to
   its candidates' ``venue``, a partition key equal to the candidate's smallest hub. Pages generated from the same
   template usually share this key, so their texts are shuffled to few partitions.
4. Candidates are verified on their full shingle sets, again in tiles. Sets are indexed by their difference from
   the tile's template, so the cost for pages that share a template depends only on those differences.

The resulting components are the same as if every pair in every bucket had been verified.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.llm.batches import offsets, ranges, encode_utf8
from formlake.llm.minhash import MinHash
from formlake.operators.graphs import connected_components
from formlake.operators.relational import look_up, union_all
from formlake.scratch import Scratch

_MAX_BATCH_PAIRS = 1 << 11


def components(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tile_rows: int = 2_000,
    tile_bytes: int = 3 << 19,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that document is
    marked ``kept``. Rows with a null text, no words or a null id are never linked and are always kept.
    Rows that share an id count as one document, which can be linked through any of their texts. Columns
    other than ``doc_id`` and ``text`` are ignored. Empty input produces empty output.

    Each side of a tile holds about ``tile_rows`` signatures or ``tile_bytes`` of text. These settings
    bound task memory and do not affect the result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signatures = docs.select("doc_id", minhash.sign("text").alias("set")).select(
        "doc_id", "set.*"
    )
    signatures = Scratch(spark, "signatures").keep(signatures)
    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    with Scratch(spark, "near-duplicates") as scratch:
        sets = scratch.keep(
            linkable.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("id")
            )
        )
        members = scratch.keep(_assign_bucket_hubs(sets, minhash))
        texts = docs.select(
            F.col("doc_id").alias("id"), encode_utf8("text").alias("text")
        )
        texts = scratch.keep(
            look_up(texts, _assign_anchors(members), ["id"]).distinct()
        )
        anchor_components = connected_components(_verify_anchor_edges(texts, minhash))

        nodes = texts.select(
            "id", "anchor", "venue", F.length("text").alias("n_bytes")
        ).join(sets.drop("digest"), "id")
        nodes = nodes.join(
            anchor_components.withColumnRenamed("node", "id"), "id", "left"
        )
        nodes = scratch.keep(nodes.withColumn("root", F.coalesce("root", "id")))
        candidates = scratch.keep(_find_candidates(members, nodes, minhash, tile_rows))
        edges = [
            linkable.join(sets.select("digest", "id"), "digest").selectExpr(
                "doc_id AS a", "id AS b"
            ),
            anchor_components.selectExpr("node AS a", "root AS b"),
            _verify_candidates(candidates, texts, minhash, tile_bytes),
        ]
        roots = connected_components(union_all(edges)).withColumnRenamed(
            "node", "doc_id"
        )

    return signatures.join(roots, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`components` keeps, with all columns and without duplicate rows."""
    duplicate_ids = (
        components(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    exceptions = (
        Scratch(docs.sparkSession, "copies").keep(duplicate_ids).alias("exceptions")
    )
    df = docs.alias("docs")
    join_condition = F.expr("docs.doc_id <=> exceptions.doc_id")
    # Deduplicate only the rows with a repeated id to avoid shuffling the other texts for this step.
    deduped = df.join(
        exceptions.filter("kept"), join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return df.join(exceptions, join_condition, "left_anti").union(deduped)


def _assign_bucket_hubs(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(bucket, id, hub)`` for the members of every bucket with more than one document."""
    banded = sets.select(F.explode(minhash.buckets("signature")).alias("bucket"), "id")
    hubs = banded.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.count("*").alias("size")
    )
    return look_up(banded, hubs.filter("size > 1").drop("size"), ["bucket"])


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Return ``(id, anchor, venue)``. A document that is the hub of all its buckets is its own anchor."""
    sort_key = F.struct(F.col("hub") == F.col("id"), -F.col("count"), "hub")
    aggregations = F.min_by("hub", sort_key).alias("anchor"), F.min("hub").alias(
        "venue"
    )
    return members.groupBy("id", "hub").count().groupBy("id").agg(*aggregations)


def _verify_anchor_edges(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the document-to-anchor edges ``(a, b)`` whose full shingle sets meet the similarity threshold."""

    def is_similar(doc_texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        cached_shingles = lru_cache(maxsize=4)(minhash.shingles)
        results = []
        for doc_text, anchor_text in zip(doc_texts, anchor_texts):
            doc_set = minhash.shingles(doc_text.as_py())
            anchor_set = cached_shingles(anchor_text.as_py())
            results.append(
                bool(doc_set)
                and minhash.alike(
                    len(doc_set & anchor_set), len(doc_set), len(anchor_set)
                )
            )
        return pa.array(results, pa.bool_())

    pairs = texts.filter("id != anchor").join(
        texts.selectExpr("id AS anchor", "text AS anchor_text"), "anchor"
    )
    return pairs.filter(
        F.arrow_udf(is_similar, "boolean")("text", "anchor_text")
    ).selectExpr("id AS a", "anchor AS b")


def _find_candidates(
    members: DataFrame, nodes: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return ``(venue, id, root, n_bytes, visits)``: the candidates for exact comparison, keyed by ``venue``."""
    member_roots = members.join(nodes.select("id", "root"), "id")
    mixed_buckets = (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("resident_load"),
            (F.sum("count") - F.max("count")).alias("visitor_load"),
        )
        .filter("visitor_load > 0")
    )
    sides = F.when(F.col("root") == F.col("largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    df = (
        look_up(members.drop("hub"), mixed_buckets, ["bucket"])
        .join(nodes, "id")
        .withColumn("visits", F.explode(sides))
    )
    schema = "venue bigint, id bigint, root bigint, n_bytes int, visits boolean"
    return _compare_in_tiles(
        df, "bucket", tile_rows, partial(_compare_signatures, minhash), schema
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, tile_bytes: int
) -> DataFrame:
    """Return edges ``(a, b)`` between the components of candidates whose full shingle sets are similar."""
    side_sizes = candidates.groupBy("venue").agg(
        F.sum(F.when(F.col("visits"), F.col("n_bytes"))).alias("visitor_load"),
        F.sum(F.when(~F.col("visits"), F.col("n_bytes"))).alias("resident_load"),
    )
    df = look_up(candidates, side_sizes, ["venue"]).join(
        texts.select("id", "text"), "id"
    )
    return _compare_in_tiles(
        df, "venue", tile_bytes, partial(_compare_sets, minhash), "a bigint, b bigint"
    )


def _compare_in_tiles(
    df: DataFrame,
    key: str,
    capacity: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile so that each probe/build pair sharing a ``key`` appears in exactly one call.

    Each side is hash-partitioned into as many blocks as its size requires, and a tile pairs one block from each.
    A small side is cheap to replicate, so the other side is then split into smaller blocks to increase parallelism.
    """

    def count_blocks(probe_side: Column) -> Column:
        block_size = F.least(
            F.greatest(F.least("visitor_load", "resident_load"), F.lit(capacity / 8)),
            F.lit(capacity),
        )
        return F.ceil(
            F.when(probe_side, F.col("visitor_load")).otherwise(F.col("resident_load"))
            / block_size
        )

    def compare_sides(tile: pa.Table) -> pa.Table:
        return compare(
            tile.filter(tile["visits"]), tile.filter(pc.invert(tile["visits"]))
        )

    is_probe = F.col("visits")
    own = F.pmod(F.xxhash64("id"), count_blocks(is_probe))
    other = F.col("other_block")
    replicated = df.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), count_blocks(~is_probe) - 1))
    )
    tiled = replicated.withColumn(
        "tile",
        F.when(is_probe, F.xxhash64(own, other)).otherwise(F.xxhash64(other, own)),
    )
    projected = tiled.drop("visitor_load", "resident_load", "other_block")
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce these partitions by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        projected.repartition(n_partitions, key, "tile")
        .groupBy(key, "tile")
        .applyInArrow(compare_sides, schema)
    )


def _compare_signatures(
    minhash: MinHash, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Return the build rows that may match a probe row, plus each probe row once per ``venue`` of its candidates."""
    names = "anchor", "id", "root", "n_shingles"
    anchors, ids, roots, sizes = (residents[name].to_numpy() for name in names)
    probe_anchors, probe_ids, probe_roots, probe_sizes = (
        visitors[name].to_numpy()[:, None] for name in names
    )
    signatures = _decode_signatures(residents, minhash)
    probe_signatures = _decode_signatures(visitors, minhash)
    keys, key_idx = np.unique(residents["venue"].to_numpy(), return_inverse=True)
    build_matched = np.zeros(len(residents), bool)
    probe_routes = np.zeros((len(visitors), len(keys)), bool)
    # Compare two documents that are both on the probe side only once, and skip anchor edges (already checked).
    pending = (roots == residents["largest"].to_numpy()) | (roots < probe_roots)
    pending &= (ids != probe_anchors) & (anchors != probe_ids)
    pending &= (100 * sizes >= minhash.percent * probe_sizes) & (
        100 * probe_sizes >= minhash.percent * sizes
    )

    def compare_pairs(probe_idx: np.ndarray, build_idx: np.ndarray) -> None:
        agreement = (probe_signatures[probe_idx] == signatures[build_idx]).sum(
            axis=1, dtype=np.int32
        )
        is_match = pending[probe_idx, build_idx] & (
            agreement >= minhash.least_agreement
        )
        build_matched[build_idx[is_match]] = probe_routes[
            probe_idx[is_match], key_idx[build_idx[is_match]]
        ] = True

    if pending.size > len(visitors) + len(residents):
        # A pair is redundant once its build row is matched and its probe row is routed to that row's key. For pages
        # that share a template, one comparison per document prunes nearly all pairs.
        compare_pairs(pending.argmax(axis=0), np.arange(len(residents)))
        compare_pairs(
            np.arange(len(visitors)),
            (pending & (key_idx == np.bincount(key_idx).argmax())).argmax(axis=1),
        )
        pending &= ~(build_matched & probe_routes.take(key_idx, axis=1))
    pairs = np.flatnonzero(pending)
    for start in range(0, len(pairs), _MAX_BATCH_PAIRS):
        compare_pairs(
            *np.divmod(pairs[start : start + _MAX_BATCH_PAIRS], len(residents))
        )

    probe_idx, targets = np.nonzero(probe_routes)
    columns = ["venue", "id", "root", "n_bytes", "visits"]
    build_rows = residents.select(columns).filter(build_matched)
    probe_rows = (
        visitors.select(columns)
        .take(probe_idx)
        .set_column(0, build_rows.field("venue"), pa.array(keys[targets]))
    )
    return pa.concat_tables([build_rows, probe_rows])


def _decode_signatures(table: pa.Table, minhash: MinHash) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(
        -1, minhash.bins
    )


class OverlapIndex:
    """Index for computing a query set's intersection size with each of ``sets`` (integers below ``universe_size``).

    The *template* contains the elements found in most of the sets. Taking the symmetric difference with the template
    preserves the Hamming distance between sets, so only those differences are indexed and looked up.
    """

    def __init__(self, sets: list[np.ndarray], universe_size: int):
        empty = np.zeros(0, np.int64)
        self.sizes = np.array([len(members) for members in sets], np.int64)
        self._template = np.flatnonzero(
            2 * np.bincount(np.concatenate([empty, *sets])) > len(sets)
        )
        differences = [
            np.setxor1d(members, self._template, assume_unique=True) for members in sets
        ]
        self._distances = np.array([len(members) for members in differences], np.int64)
        elements = np.concatenate([empty, *differences])
        self.holders = np.arange(len(sets)).repeat(self._distances)[
            np.argsort(elements)
        ]
        self._uses = np.bincount(elements, minlength=universe_size)
        self._firsts = offsets(self._uses)

    def common(self, members: np.ndarray) -> np.ndarray:
        difference = np.setxor1d(members, self._template, assume_unique=True)
        postings = self.holders[
            ranges(self._firsts[difference], self._uses[difference])
        ]
        shared = np.bincount(postings, minlength=len(self.sizes))
        return (
            len(members) - len(difference) + self.sizes - self._distances
        ) // 2 + shared


def _compare_sets(
    minhash: MinHash, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Return an edge from each probe row's component to every not-yet-merged component with a similar build row."""
    shingle_ids = defaultdict(count().__next__)

    def encode(text: pa.Scalar) -> np.ndarray:
        return np.fromiter(
            map(shingle_ids.__getitem__, minhash.shingles(text.as_py())), np.int64
        )

    build_sets = [encode(text) for text in residents["text"]]
    probe_sets = [encode(text) for text in visitors["text"]]
    index = OverlapIndex(build_sets, len(shingle_ids))
    edges = []
    roots = np.concatenate([residents["root"].to_numpy(), visitors["root"].to_numpy()])
    for i, probe in enumerate(probe_sets, start=len(build_sets)):
        unmerged = roots[: len(build_sets)] != roots[i]
        if len(probe) and unmerged.any():
            matched = roots[: len(build_sets)][
                unmerged & minhash.alike(index.common(probe), index.sizes, len(probe))
            ]
            if len(matched):
                edges += [
                    {"a": int(roots[i]), "b": root} for root in set(matched.tolist())
                ]
                roots[np.isin(roots, matched)] = roots[i]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
