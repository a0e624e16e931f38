"""Tests that temperature weights match their definition and that sampling follows the weights."""

import math
import struct
from collections import Counter, defaultdict
from itertools import count

import pytest
from xxhash import xxh64_intdigest

from formlake.llm import mixing
from formlake.scratch import Scratch
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

SOURCE_COUNTS_BY_SIZE = {1_000_000: 1, 50_000: 3, 1_000: 2}


def expected_weights(target):
    exponent, scale = target.solve(SOURCE_COUNTS_BY_SIZE)
    return [
        (size, scale * size**exponent)
        for size, num_sources in SOURCE_COUNTS_BY_SIZE.items()
        for _ in range(num_sources)
    ]


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    weights = [
        weight
        for _, weight in expected_weights(
            mixing.MixTarget(entropy=0.8, max_epochs=1_000)
        )
    ]
    assert sum(weights) == pytest.approx(1)
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.8 * math.log(6)
    )
    capped_weights = expected_weights(
        mixing.MixTarget(entropy=0.8, max_epochs=3, budget=0.5)
    )
    assert max(
        weight * 0.5 * 1_152_000 / size for size, weight in capped_weights
    ) == pytest.approx(3)


@pytest.mark.parametrize("sizes", [{}, {7: 1}, {7: 5}, {100: 4, 101: 4}])
def test_balanced_mix_is_not_reweighted(sizes):
    assert mixing.MixTarget().solve(sizes)[0] == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        mixing.MixTarget(budget=3, max_epochs=2)


def test_source_budget_is_filled_by_full_epochs_and_one_partial_epoch(spark):
    sources = ["hot"] * 600 + ["small"] * 60 + [None] * 30
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id, 20 + doc_id % 50), "en", name)
            for doc_id, name in enumerate(sources)
        ),
    ]
    docs = documents(spark, rows)
    target = mixing.MixTarget(max_epochs=2.5)
    plan = mixing.plan_mix(docs, target, block_tokens=300)
    plan = mixing.MixPlan(
        plan.exponent, plan.weights, Scratch(spark, "test").keep(plan.draws)
    )
    draws = defaultdict(list)
    for draw in sorted(plan.draws.collect(), key=lambda draw: draw.progress):
        draws[draw.source].append(draw)

    for source, tokens, _, budget in plan.weights.collect():
        source_rows = [row for row in rows if row[3] == source]
        assert (
            tokens == sum(len((row[1] or "").split()) + 1 for row in source_rows)
            and budget <= 2.5 * tokens
        )
        sampled_tokens = 0
        for draw in draws[source]:
            assert sampled_tokens < budget and draw.progress == pytest.approx(
                sampled_tokens / budget
            )
            sampled_tokens += draw.n_tokens
        assert sampled_tokens >= budget
        draw_counts = Counter(draw.doc_id for draw in draws[source])
        assert {draw_counts[row[0]] for row in source_rows} <= {
            budget // tokens,
            budget // tokens + 1,
        }
    first_epoch, second_epoch = (
        [draw.doc_id for draw in draws[None] if draw.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    draw_counts = Counter(
        draw.doc_id for source_draws in draws.values() for draw in source_draws
    )
    expected = Counter(
        row for row in docs.collect() for _ in range(draw_counts[row.doc_id])
    )
    assert Counter(plan.apply_to(docs).collect()) == expected
    reordered = mixing.plan_mix(documents(spark, rows[::-1]), target, block_tokens=300)
    assert Counter(reordered.draws.collect()) == Counter(
        draw for source_draws in draws.values() for draw in source_draws
    )


def test_draws_match_sequential_sampling_per_source(spark):
    def spark_xxhash64(*parts):
        """Reproduce Spark's xxhash64 over a seed value of 0 followed by the given values."""
        state = 42
        for part in (struct.pack("<i", 0), *parts):
            state = xxh64_intdigest(part, state)
        return state - (state >> 63 << 64)

    def iter_draws(source, sizes):
        doc_hashes = {
            doc_id: spark_xxhash64(struct.pack("<q", doc_id)) for doc_id in sizes
        }
        num_blocks = math.ceil(sum(sizes.values()) / 200)
        for epoch in count():
            block_keys = [
                spark_xxhash64(
                    source.encode(), struct.pack("<i", epoch), struct.pack("<q", n)
                )
                for n in range(num_blocks)
            ]
            yield from (
                (doc_id, epoch)
                for *_, doc_id in sorted(
                    (block_keys[h % num_blocks], h, d) for d, h in doc_hashes.items()
                )
            )

    names = ["hot"] * 300 + ["middling"] * 60 + ["small"] * 15
    rows = [
        (n, generate_text(n, 10 + n % 30), "en", name) for n, name in enumerate(names)
    ]
    sources = defaultdict(dict)
    for doc_id, text, _, source in rows:
        sources[source][doc_id] = len(text.split()) + 1
    plan = mixing.plan_mix(
        documents(spark, rows),
        mixing.MixTarget(entropy=0.9, max_epochs=9),
        block_tokens=200,
    )

    token_counts = [sum(sizes.values()) for sizes in sources.values()]
    expected = []
    weights = [
        size**plan.exponent / sum(other**plan.exponent for other in token_counts)
        for size in token_counts
    ]
    assert -sum(weight * math.log(weight, 3) for weight in weights) == pytest.approx(
        0.9
    )
    for (source, sizes), weight in zip(sources.items(), weights):
        remaining_tokens = round(weight * sum(token_counts))
        draws = iter_draws(source, sizes)
        while remaining_tokens > 0:
            expected.append(next(draws))
            remaining_tokens -= sizes[expected[-1][0]]
    assert sorted(plan.draws.select("doc_id", "epoch").collect()) == sorted(expected)
