"""Temperature-based source mixing.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1
keeps the original distribution and 0 weights all sources equally. Bisection finds the exponent that flattens the
mix just enough to reach a target entropy, subject to a cap on how often small sources are repeated.

Sampling avoids a full sort of any source. Documents are hashed into blocks, the blocks are permuted
independently for each epoch, and blocks are selected until the source's token budget is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.batches import CodePointBatch, map_texts
from formlake.operators.relational import look_up
from formlake.scratch import Scratch

_STRETCH_BITS = 12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, size and repetition limit for a source mix.

    ``entropy`` is the target entropy of the weights as a fraction of the maximum. ``budget`` is the
    size of the mix as a multiple of the corpus size. No source is sampled for more than ``max_epochs`` epochs,
    even if the entropy target is missed as a result.
    """

    entropy: float = 0.95
    max_epochs: float = 2.0
    budget: float = 1.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "entropy must lie from 0 to 1, and budget above 0 and within max_epochs"
            )

    def solve(self, size_histogram: Mapping[int, int]) -> tuple[float, float]:
        """Return ``(exponent, scale)`` such that a source of ``n`` tokens has weight ``scale * n ** exponent``."""
        if not size_histogram:
            return 1.0, 0.0
        sizes, counts = np.array(sorted(size_histogram.items()), np.float64).T

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (counts @ sizes**exponent)

        def is_below_target_entropy(exponent: float) -> bool:
            entropy = -counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )
            return entropy < self.entropy * math.log(counts.sum()) - 1e-12

        def is_within_max_epochs(exponent: float) -> bool:
            return (
                self.budget * (counts @ sizes) * compute_weights(exponent) / sizes
            ).max() <= self.max_epochs

        exponent = max(
            _bisect_threshold(is_below_target_entropy),
            _bisect_threshold(is_within_max_epochs),
        )
        return exponent, float(1 / (counts @ sizes**exponent))


@dataclass(frozen=True)
class MixPlan:
    """Per-source ``weights`` and the document ``draws`` sampled according to them.

    Their columns are ``(source, tokens, weight, budget)`` and ``(doc_id, source, n_tokens, epoch, progress)``.
    ``progress`` is the fraction of the source's budget consumed before a draw. Ordering the draws by it
    interleaves the sources, keeping the mix consistent throughout training.
    """

    exponent: float
    weights: DataFrame
    draws: DataFrame

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per draw, preserving all columns."""
        draw_counts = self.draws.groupBy("doc_id", "source").count().alias("times")
        join_condition = [
            F.col(f"docs.{key}").eqNullSafe(F.col(f"times.{key}"))
            for key in ("doc_id", "source")
        ]
        sampled = (
            docs.alias("docs")
            .join(draw_counts, join_condition)
            .select(F.struct("docs.*").alias("row"), "times.count")
        )
        return sampled.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        ).select("row.*")


def estimate_token_count(text: Column | str) -> Column:
    """Estimate the token count without a tokenizer, as the word count plus one end-of-sequence token."""

    def count_tokens(texts: list[bytes]) -> pa.Array:
        characters = CodePointBatch(texts)
        return pa.array(
            characters.count(np.diff(characters.not_blank(), prepend=False)) // 2 + 1
        )

    return map_texts(text, count_tokens, "bigint")


def plan_mix(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> MixPlan:
    """Compute source weights and sample ``docs`` to each source's budget, overshooting by less than one document.

    ``tokens`` is the token count per row and defaults to :func:`estimate_token_count` of the full text; nulls and
    values below 1 count as 1. Null is treated as a regular source. Rows with the same source and ``doc_id``, including
    null, are sampled together as one document. Sources of equal size get equal weights, and sampling is deterministic
    given the rows and ``seed``. Other columns are ignored, and empty input produces an empty mix.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    token_count = F.greatest(
        (estimate_token_count("text") if tokens is None else tokens).cast("bigint"),
        F.lit(1),
    )
    # Wrap the source in an array to make it a null-safe join key.
    doc_sizes = docs.select(
        "doc_id", F.array("source").alias("group"), token_count.alias("n_tokens")
    )
    doc_sizes = scratch.keep(
        doc_sizes.groupBy("doc_id", "group").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sources = scratch.keep(
        doc_sizes.groupBy("group").agg(F.sum("n_tokens").alias("tokens"))
    )

    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct sizes, regardless of the source count.
    size_histogram = dict(sources.groupBy("tokens").count().collect())
    exponent, scale = target.solve(size_histogram)
    total_budget = target.budget * sum(
        size * count for size, count in size_histogram.items()
    )
    weight = scale * F.pow("tokens", exponent)
    budget = F.least(
        F.round(total_budget * weight).cast("bigint"),
        F.floor(target.max_epochs * F.col("tokens")),
    )
    sources = sources.withColumns({"weight": weight, "budget": budget})

    source = F.col("group")[0].alias("source")
    draws = _sample_documents(
        doc_sizes.join(sources.filter("budget > 0").drop("weight"), "group"),
        block_tokens,
        seed,
    )
    return MixPlan(
        exponent,
        sources.select(source, "tokens", "weight", "budget"),
        draws.select(
            "doc_id",
            source,
            "n_tokens",
            "epoch",
            (F.col("spent") / F.col("budget")).alias("progress"),
        ),
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] where a monotonic ``predicate`` is true, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _sample_documents(doc_sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Return one row per sampled document and ``epoch``, with the source's tokens consumed before it as ``spent``."""
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    doc_blocks = doc_sizes.withColumn(
        "block", F.pmod(doc_hash, F.ceil(F.col("tokens") / block_tokens))
    )
    blocks = doc_blocks.groupBy("group", "block", "tokens", "budget").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) div tokens").cast("int"))
    sort_key = F.xxhash64(F.lit(seed), "group", "epoch", "block")
    epoch_blocks = blocks.withColumn("epoch", F.explode(epochs)).withColumn(
        "turn", sort_key
    )

    # Use a two-level prefix sum, within and across hash ranges, so no window partition holds an entire source.
    epoch_blocks = epoch_blocks.withColumn(
        "stretch", F.shiftright("turn", 64 - _STRETCH_BITS)
    )
    range_keys = ["group", "epoch", "stretch"]
    ranges = epoch_blocks.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    ranges = ranges.select(
        *range_keys,
        _exclusive_running_sum("size", range_keys[:2], ["stretch"]).alias("earlier"),
    )
    block_offset = (
        F.col("epoch") * F.col("tokens")
        + F.col("earlier")
        + _exclusive_running_sum("size", range_keys, ["turn", "block"])
    )
    selected_blocks = (
        look_up(epoch_blocks, ranges, range_keys)
        .withColumn("opens_at", block_offset)
        .filter("opens_at < budget")
    )

    doc_offsets = doc_blocks.withColumn(
        "within",
        _exclusive_running_sum("n_tokens", ["group", "block"], [doc_hash, "doc_id"]),
    )
    sampled = doc_offsets.join(
        selected_blocks.select("group", "block", "epoch", "opens_at"),
        ["group", "block"],
    )
    return sampled.withColumn("spent", F.col("opens_at") + F.col("within")).filter(
        "spent < budget"
    )


def _exclusive_running_sum(
    column: str, partition_by: list[str], order_by: list[Column | str]
) -> Column:
    """Sum ``column`` over the preceding rows of each window partition. ``order_by`` must have no ties."""
    return F.sum(column).over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    ) - F.col(column)
