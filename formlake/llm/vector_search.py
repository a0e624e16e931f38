"""Exact top-k search over embeddings by columnar branch-and-bound.

Vectors are quantised to integers and stored in columnar *slabs*: batches of a few thousand vectors in which each
dimension is contiguous, ordered by descending sum of squares. A search accumulates scores one block of dimensions at a
time. By the Cauchy-Schwarz inequality, the remaining dimensions contribute at most the product of the two residual
norms. Pairs whose upper bound falls below the query's k-th best score are pruned. Once few pairs remain, they are
compacted into a sparse list and later blocks are read only for them (de Vries, Mamoulis, Nes and Kersten, "Efficient
k-NN Search on Vertically Decomposed Data", 2002). Bounds are integers too, so rounding cannot drop a neighbour or tie.

Neither side has to fit in memory. Both are hashed into buckets of bounded size, each task searches a *tile* (one query
bucket against one candidate bucket), and Spark merges the per-tile top-k results. Slabs are bucketed by position, so
frequent ids or vectors cannot cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from formlake.llm.vectors import (
    FixedPointQuantiser,
    iter_vector_batches,
    pad_or_truncate,
)
from formlake.operators.relational import union_all
from formlake.scratch import Scratch
from formlake.session import run_in_parallel
from formlake.shipping import ship_library

METRICS = ("inner_product", "euclidean")

_SLAB_SCHEMA = "ids binary, dimensions binary, value_type string, values binary"
_RESULT_COLUMNS = ("query_slab", "query_place", "query_id", "vec_id", "score")

# Sized so that the bounds for one query batch against a slab fit in the CPU cache.
_QUERY_BATCH_SIZE = 128
# Approximate per-pair cost of a sparse gather relative to a dense matrix product.
_LISTING_COST = 32
# When there is no threshold yet, seed one by fully scoring this multiple of k of the highest-bound pairs.
_CANDIDATES_PER_SLOT = 4
_SCORE_LIMIT = 2**63 - 2
_EMPTY_SLOT_SCORE = -(2**63)


@dataclass(frozen=True)
class TopKSearch:
    """Finds the ``k`` highest-scoring vectors for each query, after quantising them with ``coding``.

    The score is the ``inner_product``, or the negative squared distance for ``euclidean``. ``skip_own_id`` excludes
    candidates with the same id as the query. ``blocks`` (the number of dimension blocks), ``slab_rows`` and
    ``tile_bytes`` (the size of each side of a tile) tune speed and memory use, and do not affect the result.

    Scores below ``least_score`` are filtered out. This threshold applies from the first block, so a near-duplicate
    search can prune early even when the k-th best score is low.
    """

    k: int
    coding: FixedPointQuantiser
    metric: str = "inner_product"
    skip_own_id: bool = True
    blocks: int = 16
    slab_rows: int = 2048
    tile_bytes: int = 16 << 20
    least_score: int = -_SCORE_LIMIT

    def __post_init__(self):
        if (
            self.metric not in METRICS
            or min(self.k, self.blocks, self.slab_rows, self.tile_bytes) < 1
        ):
            raise ValueError(
                f"The metric must be one of {METRICS}, and k and all sizes at least 1"
            )
        if abs(self.least_score) > _SCORE_LIMIT:
            raise ValueError("The least score must fit in 64 bits")

    def between(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return up to k of the top-scoring ``candidates`` for each query, as ``(query_id, rank, vec_id, score)``.

        Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Ranks start at 1, with ties
        broken by ascending id. Rows with a null id, a null vector, or a null or non-finite component are skipped.
        Shorter vectors are zero-padded, so an empty vector has an inner product of 0. Duplicate rows are treated as
        separate queries or candidates. Scores saturate at the 64-bit limits, and the result is empty if either input
        is empty.
        """
        return self.in_slabs(
            queries,
            Scratch(candidates.sparkSession, "slabs").keep(self.lay_out(candidates)),
        )

    def lay_out(self, vectors: DataFrame) -> DataFrame:
        """Pack ``vectors`` into slabs without a shuffle. Persist the result to reuse it across searches."""
        ship_library(vectors.sparkSession)
        keyed_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
            F.isnotnull("vec_id")
        )
        return keyed_df.mapInArrow(self._pack, _SLAB_SCHEMA).withColumn(
            "slab", F.monotonically_increasing_id()
        )

    def in_slabs(self, queries: DataFrame, slabs: DataFrame) -> DataFrame:
        """Like :meth:`between`, but search stored slabs built by :meth:`lay_out` with the same quantiser."""
        spark = queries.sparkSession
        query_slabs = Scratch(spark, "queries").keep(self.lay_out(queries))
        (n_query_buckets, _), (n_candidate_buckets, n_slabs) = run_in_parallel(
            spark, (partial(self._groups, df) for df in (query_slabs, slabs))
        )
        cores = spark.sparkContext.defaultParallelism
        n_candidate_buckets = max(
            n_candidate_buckets, min(n_slabs, cores // n_query_buckets)
        )
        # Tiles are compute-heavy for their size, so Spark must not coalesce the partitions by size.
        n_partitions = min(n_query_buckets * n_candidate_buckets, 64 * cores)

        def hash_to_bucket(n_buckets: int) -> Column:
            return F.pmod(F.xxhash64("slab"), F.lit(n_buckets)).cast("int")

        def explode_buckets(n_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

        def group_by_tile(
            df: DataFrame, tile_row: Column, tile_column: Column
        ) -> GroupedData:
            tiled_df = df.select(
                "*", tile_row.alias("tile_row"), tile_column.alias("tile_column")
            )
            return tiled_df.repartition(
                n_partitions, "tile_row", "tile_column"
            ).groupBy("tile_row", "tile_column")

        grouped_candidates = group_by_tile(
            slabs, explode_buckets(n_query_buckets), hash_to_bucket(n_candidate_buckets)
        )
        tiles = group_by_tile(
            query_slabs,
            hash_to_bucket(n_query_buckets),
            explode_buckets(n_candidate_buckets),
        ).cogroup(grouped_candidates)
        matches = tiles.applyInArrow(
            partial(search_tile, self),
            ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
        )
        return self._best(matches, "query_slab", "query_place")

    def refreshed(
        self,
        neighbours: DataFrame,
        queries: DataFrame,
        unchanged: DataFrame,
        added: DataFrame,
    ) -> DataFrame:
        """Incrementally update ``neighbours`` to match :meth:`between` over the ``unchanged`` and ``added`` candidates.

        ``unchanged`` holds the previous candidates that were neither modified nor deleted. Ids must be unique on each
        side. A query is compared only with ``added`` unless it is new or has lost a neighbour, since only then can an
        unchanged candidate enter its top k. The cost therefore scales with the delta rather than the full dataset.
        """
        scratch = Scratch(queries.sparkSession, "refresh")
        stale_query_ids = neighbours.join(
            unchanged.select("vec_id"), "vec_id", "left_anti"
        ).select("query_id")
        active_matches = neighbours.join(
            queries.selectExpr("vec_id AS query_id"), "query_id", "left_semi"
        )
        reusable_matches = scratch.keep(
            active_matches.join(stale_query_ids, "query_id", "left_anti").select(
                "query_id", "vec_id", "score"
            )
        )
        pending_queries = queries.join(
            reusable_matches.selectExpr("query_id AS vec_id"), "vec_id", "left_anti"
        )
        pending_queries = scratch.keep(pending_queries.select("vec_id", "embedding"))
        match_dfs = [reusable_matches, self.between(queries, added)]
        if not pending_queries.isEmpty():
            match_dfs.append(self.between(pending_queries, unchanged))
        return self._best(union_all(match_dfs), "query_id")

    def _best(self, matches: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = matches.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.filter(F.col("rank") <= self.k)

    def _groups(self, slabs: DataFrame) -> tuple[int, int]:
        """Return the number of buckets needed for ``slabs`` at ``tile_bytes`` each, and the number of slabs."""
        total_bytes, n_slabs = slabs.agg(
            F.sum(F.length("ids") + F.length("values")), F.count("*")
        ).first()
        return (
            max(min(math.ceil((total_bytes or 0) / self.tile_bytes), n_slabs), 1),
            n_slabs,
        )

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            for valid_mask, rows in iter_vector_batches(
                batch["embedding"], self.coding, self.slab_rows
            ):
                if len(rows):
                    yield pa.RecordBatch.from_pylist(
                        [
                            Slab.of_rows(
                                ids[: len(valid_mask)][valid_mask], rows
                            ).stored()
                        ]
                    )
                ids = ids[len(valid_mask) :]


def search_tile(search: TopKSearch, asking: pa.Table, offered: pa.Table) -> pa.Table:
    """Search the candidate slabs ``offered`` with the query slabs ``asking``; return each query's top k by rank."""
    buffers = {}
    for record in asking.to_pylist():
        slab = Slab.read(record)
        rows = slab.rows()
        for start in range(0, len(rows), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            buffers[record["slab"], start] = TopKBuffer(
                search, slab.ids[batch_slice], rows[batch_slice]
            )
    # Scan in id order so that later slabs lose ties, which lets heavily duplicated vectors be pruned too.
    for slab in sorted(
        map(Slab.read, offered.to_pylist()), key=lambda slab: slab.ids[0]
    ):
        candidates = CandidateSlab(search, slab)
        for buffer in buffers.values():
            buffer.meet(candidates)

    results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
    for (slab_id, start), buffer in buffers.items():
        rows, _ = filled = np.nonzero(buffer.scores != _EMPTY_SLOT_SCORE)
        slab_ids = np.full(len(rows), slab_id)
        results.append(
            [
                slab_ids,
                start + rows,
                buffer.query_ids[rows],
                buffer.ids[filled],
                buffer.scores[filled],
            ]
        )
    return pa.table(list(np.concatenate(results, axis=1)), names=_RESULT_COLUMNS)


class Slab(NamedTuple):
    """A columnar batch of vectors sorted by ``ids``. Row ``i`` of ``values`` holds dimension ``dimensions[i]``."""

    ids: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray

    @classmethod
    def of_rows(cls, ids: np.ndarray, rows: np.ndarray) -> Slab:
        id_order = np.argsort(ids)
        dim_order = np.argsort(-np.square(rows).sum(axis=0))
        max_abs = np.abs(rows).max(initial=0)
        storage_dtype = next(
            (
                dtype
                for dtype in (np.int8, np.int16, np.int32)
                if max_abs <= np.iinfo(dtype).max
            ),
            np.float64,
        )
        return cls(
            ids[id_order],
            dim_order.astype(np.int32),
            rows.astype(storage_dtype).T[np.ix_(dim_order, id_order)],
        )

    @classmethod
    def read(cls, record: dict) -> Slab:
        ids = np.frombuffer(record["ids"], "<i8")
        dimensions = np.frombuffer(record["dimensions"], "<i4")
        return cls(
            ids,
            dimensions,
            np.frombuffer(record["values"], record["value_type"]).reshape(-1, len(ids)),
        )

    def stored(self) -> dict:
        return {
            "ids": self.ids.astype("<i8").tobytes(),
            "dimensions": self.dimensions.astype("<i4").tobytes(),
            "value_type": self.values.dtype.str,
            "values": self.values.tobytes(),
        }

    def rows(self) -> np.ndarray:
        return self.values[np.argsort(self.dimensions)].T


class BlockedVectors:
    """Query or candidate vectors, one per column of ``values``, split into blocks of dimensions.

    ``_lengths`` has one row per entry of ``block_offsets``, holding the residual norms from that offset onwards. The
    rows of ``extra_terms`` hold score terms that are not tied to a dimension.
    """

    def __init__(
        self,
        values: np.ndarray,
        block_offsets: np.ndarray,
        kind: type,
        sign: int,
        extra_terms: list[np.ndarray],
    ):
        squared_norms = np.add.reduceat(
            np.pad(np.square(values), ((0, 1), (0, 0))), block_offsets
        )
        residual_norms = _lengths(np.cumsum(squared_norms[::-1], axis=0)[::-1])
        # The first block has no previous residual bound to subtract.
        residual_norms[0] = 0
        self._values = _cast_integers(values, kind)
        self._lengths = _cast_integers(residual_norms, kind)
        self._cuts = block_offsets
        self._sign = sign
        self._extras = extra_terms
        self._stretches: dict[tuple[int, int], np.ndarray] = {}

    def stretch(self, start: int, stop: int) -> np.ndarray:
        """Stack blocks ``[start, stop)`` with the residual norms at ``stop`` and the signed ones at ``start``.

        A single product of the query and candidate matrices then adds the blocks' contribution and tightens the upper
        bound. After the last block, the bound equals the exact score.
        """
        if (start, stop) not in self._stretches:
            values = self._values[self._cuts[start] : self._cuts[stop]]
            residual_norms = self._lengths
            extra_terms = self._extras if start == 0 else []
            self._stretches[start, stop] = np.vstack(
                [
                    values,
                    residual_norms[stop],
                    self._sign * residual_norms[start],
                    *extra_terms,
                ]
            )
        return self._stretches[start, stop]


class CandidateSlab:
    """A slab of candidates, preprocessed once and reused for every query in a tile."""

    def __init__(self, search: TopKSearch, slab: Slab):
        self.ids = slab.ids
        self._dimensions = slab.dimensions
        self._values = slab.values.astype(np.float64)
        self._is_distance = search.metric == "euclidean"
        self.blocks = max(min(search.blocks, len(slab.dimensions)), 1)
        self._cuts = np.arange(self.blocks + 1) * len(slab.dimensions) // self.blocks
        self._longest = _lengths(np.square(self._values).sum(axis=0)).max()
        self._sides: dict[type, BlockedVectors] = {}

    def sides(self, queries: np.ndarray) -> tuple[BlockedVectors, BlockedVectors, type]:
        """Return the blocked queries, the blocked candidates and their dtype, the fastest that keeps all sums exact."""
        queries = queries.astype(np.float64)
        max_magnitude = (
            16 * max(self._longest, _lengths(np.square(queries).sum(axis=1)).max()) ** 2
        )
        dtype = (
            np.float32
            if max_magnitude < 2**24
            else np.float64 if max_magnitude < 2**53 else object
        )

        def build_extra_terms(values: np.ndarray) -> list[np.ndarray]:
            """Return the squared-norm terms of ``-|q - c|^2 = 2 q.c - |q|^2 - |c|^2`` (Euclidean metric only)."""
            if not self._is_distance:
                return []
            squared_norms = np.square(_cast_integers(values, dtype)).sum(axis=0)
            return [squared_norms, -np.ones_like(squared_norms)]

        if dtype not in self._sides:
            self._sides[dtype] = BlockedVectors(
                self._values, self._cuts, dtype, 1, build_extra_terms(self._values)
            )
        aligned = pad_or_truncate(queries, len(self._dimensions)).T[
            self._dimensions
        ] * (2 if self._is_distance else 1)
        return (
            BlockedVectors(
                aligned, self._cuts, dtype, -1, build_extra_terms(queries.T)[::-1]
            ),
            self._sides[dtype],
            dtype,
        )


class TopKBuffer:
    """The running top-k ``ids`` and ``scores`` for a batch of queries, with one row per query."""

    def __init__(self, search: TopKSearch, query_ids: np.ndarray, queries: np.ndarray):
        self.query_ids = query_ids
        self._queries = queries
        self._search = search
        self.ids = np.zeros((len(queries), search.k), np.int64)
        self.scores = np.full(self.ids.shape, _EMPTY_SLOT_SCORE)
        # Blocks to read before the first pruning check. Adapts to how many the previous slab needed to prune most pairs.
        self._warm_up = math.ceil(search.blocks / 4)

    def meet(self, candidates: CandidateSlab) -> list[int]:
        """Update the top k with ``candidates`` and return the number of pairs evaluated for each block."""
        *operands, dtype = candidates.sides(self._queries)
        thresholds = self._needed(candidates.ids[0], dtype)
        n_blocks = candidates.blocks
        pair_counts, bounds, stop = [], 0, max(min(self._warm_up, n_blocks - 1), 1)
        lacks_threshold = thresholds.min() == -np.inf

        def compute_deltas(
            rows: np.ndarray, columns: np.ndarray, stop: int
        ) -> np.ndarray:
            query_matrix, candidate_matrix = (
                operand.stretch(len(pair_counts), stop) for operand in operands
            )
            return (
                query_matrix.take(rows, axis=1) * candidate_matrix.take(columns, axis=1)
            ).sum(axis=0)

        while True:
            query_matrix, candidate_matrix = (
                operand.stretch(len(pair_counts), stop) for operand in operands
            )
            bounds += query_matrix.T @ candidate_matrix
            pair_counts += [bounds.size] * (stop - len(pair_counts))
            active_mask = bounds >= thresholds[:, None]
            sparse_limit = bounds.size / _LISTING_COST
            is_final = stop >= n_blocks - 1
            if lacks_threshold or (
                is_final and np.count_nonzero(active_mask) > sparse_limit
            ):
                thresholds = np.maximum(
                    thresholds,
                    self._reached(
                        bounds, candidates.ids, partial(compute_deltas, stop=n_blocks)
                    ),
                )
                active_mask = bounds >= thresholds[:, None]
            if is_final or np.count_nonzero(active_mask) <= sparse_limit:
                break
            stop = (stop + n_blocks) // 2

        active_indices = np.flatnonzero(active_mask)
        (rows, columns), bounds = np.divmod(
            active_indices, len(candidates.ids)
        ), bounds.take(active_indices)
        self._warm_up, step = stop - (len(active_indices) < sparse_limit / 8), 1
        while len(pair_counts) < n_blocks:
            stop, step = min(len(pair_counts) + step, n_blocks), 2 * step
            bounds += compute_deltas(rows, columns, stop)
            pair_counts += [bounds.size] * (stop - len(pair_counts))
            active_mask = bounds >= thresholds[rows]
            rows, columns, bounds = (
                rows[active_mask],
                columns[active_mask],
                bounds[active_mask],
            )
        self._admit(rows, candidates.ids[columns], _clip_scores(bounds))
        return pair_counts

    def _needed(self, min_id: int, kind: type) -> np.ndarray:
        """Return, for each query, the minimum score at which an id of at least ``min_id`` could enter the top k."""
        kth_scores = self.scores[:, -1]
        kth_ids = self.ids[:, -1]
        return _as_threshold(
            np.maximum(kth_scores + (min_id >= kth_ids), self._search.least_score), kind
        )

    def _reached(
        self, bounds: np.ndarray, ids: np.ndarray, compute_deltas: Callable
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by fully scoring its highest-bound candidates."""
        k = self._search.k
        shortlist_size = min(_CANDIDATES_PER_SLOT * k, len(ids))
        if shortlist_size < k:
            return np.full(len(bounds), -np.inf, bounds.dtype)
        rows = np.arange(len(bounds))[:, None]
        columns = np.argpartition(bounds, -shortlist_size, axis=1)[:, -shortlist_size:]
        scores = _clip_scores(bounds[rows, columns] + compute_deltas(rows, columns))
        if self._search.skip_own_id:
            scores[ids[columns] == self.query_ids[:, None]] = _EMPTY_SLOT_SCORE
        return _as_threshold(np.sort(scores, axis=1)[:, -k], bounds.dtype)

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if self._search.skip_own_id:
            non_self_mask = self.query_ids[rows] != ids
            rows = rows[non_self_mask]
            ids = ids[non_self_mask]
            scores = scores[non_self_mask]
        affected_rows, k = np.unique(rows), self._search.k
        rows = np.concatenate([affected_rows.repeat(k), rows])
        ids = np.concatenate([self.ids[affected_rows].ravel(), ids])
        scores = np.concatenate([self.scores[affected_rows].ravel(), scores])
        order = np.lexsort((ids, ~scores, rows))
        top_k_indices = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.ids[affected_rows], self.scores[affected_rows] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )


def _lengths(squared_norms: np.ndarray) -> np.ndarray:
    """Return integer upper bounds on the square roots of ``squared_norms``, allowing for floating-point error."""
    return np.ceil(np.sqrt(squared_norms) * (1 + 1e-9))


def _cast_integers(values: np.ndarray, kind: type) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values) if kind is object else values.astype(kind)


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT) if scores.dtype == object else scores
    ).astype(np.int64)


def _as_threshold(scores: np.ndarray, kind: type) -> np.ndarray:
    """Convert scores to pruning thresholds, using ``-inf`` for empty slots and scores that may have been clipped up."""
    thresholds = scores.astype(kind)
    thresholds[scores <= -_SCORE_LIMIT] = -np.inf
    return thresholds
