"""Tests for exact top-k search against a brute-force Python reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlake.llm.vector_search import (
    CandidateSlab,
    TopKBuffer,
    TopKSearch,
    Slab,
    search_tile,
)
from formlake.llm.vectors import FixedPointQuantiser
from formlake.scratch import Scratch
from formlake.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_VECTORS, embeddings

LIMIT = 2**63 - 2


def brute_force_search(queries, candidates, search):
    def quantise(rows):
        return [
            (vec_id, [math.floor(search.coding.scale * x) for x in vector])
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    def score(left, right):
        dot_product = sum(x * y for x, y in zip(left, right))
        exact = (
            dot_product
            if search.metric == "inner_product"
            else 2 * dot_product - sum(x * x for x in left + right)
        )
        return max(-LIMIT, min(exact, LIMIT))

    results, candidates = [], quantise(candidates)
    for query_id, query in quantise(queries):
        eligible = [
            row for row in candidates if row[0] != query_id or not search.skip_own_id
        ]
        ranking = sorted(
            (-score(query, vector), vec_id) for vec_id, vector in eligible
        )[: search.k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking, 1)
        ]
    return sorted(row for row in results if row[3] >= search.least_score)


def search_single_tile(queries, candidates, search):
    def pack_slabs(rows):
        vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
        batch = pa.record_batch(
            {"vec_id": [vec_id for vec_id, _ in rows], "embedding": vectors}
        )
        table = pa.Table.from_batches(list(search._pack(iter([batch]))))
        return table.append_column("slab", pa.array(range(len(table))))

    results, ranks = [], {}
    for row in search_tile(
        search, pack_slabs(queries), pack_slabs(candidates)
    ).to_pylist():
        slab, position, query_id, vec_id, score = row.values()
        ranks[slab, position] = ranks.get((slab, position), 0) + 1
        results.append((query_id, ranks[slab, position], vec_id, score))
    return sorted(results)


def make_clustered_vectors(count, dim, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((100, dim))
    vectors = centres[rng.integers(100, size=count)] + spread * rng.standard_normal(
        (count, dim)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_multi_tile_search_matches_brute_force(spark, metric):
    vectors = make_clustered_vectors(600, 12, 0.3).tolist()
    # A third of the rows share the same vector, so most ranks depend on the ID tie-breaker.
    rows = [
        (vec_id * 7 % 601, vectors[0] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ]
    queries = rows[::13] + EDGE_CASE_VECTORS
    candidates = rows + EDGE_CASE_VECTORS
    search = TopKSearch(
        5, FixedPointQuantiser(256), metric, slab_rows=16, tile_bytes=1_000
    )
    result_df = search.between(
        embeddings(spark, queries), embeddings(spark, candidates)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        queries, candidates, search
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Cartesian" not in plan and "Broadcast" not in plan


def test_search_reuses_stored_slabs_and_handles_small_or_empty_inputs(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5])]
    search = TopKSearch(5, FixedPointQuantiser(4), skip_own_id=False)
    slabs = Scratch(spark, "test").keep(search.lay_out(embeddings(spark, rows)))
    assert sorted(search.in_slabs(embeddings(spark, rows[:1]), slabs).collect()) == [
        (1, 1, 1, 16),
        (1, 2, 2, 8),
    ]
    assert search.in_slabs(embeddings(spark, []), slabs).collect() == []
    assert (
        search.between(
            embeddings(spark, rows), embeddings(spark, [(3, None)])
        ).collect()
        == []
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.integers(-9, 40), st.lists(st.integers(-3, 3), max_size=7)),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([1, 300, 1_400, 2**20 + 1, 2**29 + 1, 2**40 + 1]),
    st.builds(
        dict,
        k=st.integers(1, 4),
        metric=st.sampled_from(["inner_product", "euclidean"]),
        skip_own_id=st.booleans(),
        blocks=st.integers(1, 8),
        slab_rows=st.integers(1, 40),
        least_score=st.just(-LIMIT)
        | st.sampled_from([-2, 0, 3, 300**2, 2**40 + 2**21 + 1, LIMIT]),
    ),
)
def test_search_is_exact_for_ties_and_scores_of_any_magnitude(rows, scale, options):
    search = TopKSearch(coding=FixedPointQuantiser(scale), **options)
    assert search_single_tile(rows[::3], rows, search) == brute_force_search(
        rows[::3], rows, search
    )


@pytest.mark.parametrize(
    ("spread", "scale"), [(0.2, 256), (5.0, 256), (1.0, 3), (0.5, 2**20)]
)
def test_pruning_preserves_nearest_neighbours(spread, scale):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(3_000, 24, spread) * rng.uniform(
        0.7, 1.0, (3_000, 1)
    )
    rows = list(zip(rng.permutation(3_000).tolist(), vectors.tolist()))
    search = TopKSearch(3, FixedPointQuantiser(scale), blocks=6, slab_rows=500)
    assert search_single_tile(rows[:40], rows, search) == brute_force_search(
        rows[:40], rows, search
    )


@pytest.mark.parametrize(
    ("spread", "listed_from"), [(0.1, 4), (100, 15)], ids=["clusters", "noise"]
)
def test_later_blocks_are_read_only_for_unpruned_pairs(spread, listed_from):
    search = TopKSearch(5, FixedPointQuantiser(256))
    codes = search.coding.encode(make_clustered_vectors(4_000, 64, spread))
    ids = np.arange(4_000)
    buffer = TopKBuffer(search, ids[:100], codes[:100])
    for half in np.split(ids, 2):
        pair_counts = buffer.meet(
            CandidateSlab(search, Slab.of_rows(ids[half], codes[half]))
        )
        assert (
            pair_counts == sorted(pair_counts, reverse=True)
            and pair_counts[0] == 200_000
            and 6_500 > pair_counts[listed_from] >= pair_counts[-1] > 0
        )


def test_minimum_score_prunes_noise_early():
    search = TopKSearch(5, FixedPointQuantiser(256), least_score=int(0.9 * 256**2))
    codes = search.coding.encode(make_clustered_vectors(2_000, 64, 100))
    ids = np.arange(2_000)
    codes[1_000] = codes[7]
    buffer = TopKBuffer(search, ids[:100], codes[:100])
    pair_counts = buffer.meet(CandidateSlab(search, Slab.of_rows(ids, codes)))
    assert pair_counts[4] < 6_500 and pair_counts[8] < 200
    assert (
        np.argwhere(buffer.scores > 0).tolist() == [[7, 0]]
        and buffer.ids[7, 0] == 1_000
    )


@pytest.mark.parametrize("has_losses", [False, True])
def test_incremental_refresh_matches_full_search_and_reruns_only_affected_queries(
    spark, has_losses, monkeypatch
):
    vectors = make_clustered_vectors(400, 12, 0.3).tolist()
    search = TopKSearch(3, FixedPointQuantiser(8))
    rows = [(vec_id * 7 % 401, vector) for vec_id, vector in enumerate(vectors)]
    existing, added = rows[:300], rows[300:]
    previous_results = brute_force_search(existing[:40], existing, search)
    queries, retained = (
        (existing[5:45], existing[:280]) if has_losses else (existing[:40], existing)
    )
    search_sizes = []
    original_between = TopKSearch.between

    def spy_between(search, queries, candidates):
        search_sizes.append((queries.count(), candidates.count()))
        return original_between(search, queries, candidates)

    monkeypatch.setattr(TopKSearch, "between", spy_between)
    neighbours_df = create_small_dataframe(
        spark,
        previous_results,
        "query_id bigint, rank int, vec_id bigint, score bigint",
    )
    result_df = search.refreshed(
        neighbours_df,
        *(embeddings(spark, subset) for subset in (queries, retained, added)),
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        queries, retained + added, search
    )
    stale_query_ids = {
        query_id
        for query_id, _, vec_id, _ in previous_results
        if vec_id not in dict(retained)
    } & dict(queries).keys()
    assert search_sizes == [(40, 100), *[(len(stale_query_ids) + 5, 280)] * has_losses]


@pytest.mark.parametrize(
    "options", [{"k": 0}, {"k": 1, "metric": "cosine"}, {"k": 1, "least_score": 2**63}]
)
def test_rejects_invalid_search_options(options):
    with pytest.raises(ValueError):
        TopKSearch(coding=FixedPointQuantiser(1), **options)
