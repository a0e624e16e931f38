"""Labelled training data: deterministic folds by document id, and stratified samples of bounded size."""

from __future__ import annotations

from collections import Counter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.scratch import Scratch
from formlake.session import create_small_dataframe

_DRAWS = 1 << 48
_STEPS = 1 << 10


def in_fold(n_folds: int, fold_idx: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold_idx``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_idx)


class LabelledSample(NamedTuple):
    """Sampled ``(doc_id, label, text)`` rows and the document count per label before sampling."""

    rows: DataFrame
    totals: dict[Any, int]


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_label: int,
    scratch: Scratch,
) -> LabelledSample:
    """Sample at most ``max_per_label`` whole documents for each value of ``label_col`` in ``labels``.

    Sampling depends only on the ids, so it is independent of partitioning. Null ids and labels are ignored.
    Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    labelled_df = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    labelled_df = scratch.keep(
        labelled_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    label_counts = dict(sorted(labelled_df.groupBy("label").count().collect()))

    def sample_by_threshold(thresholds: dict[Any, int]) -> DataFrame:
        schema = f"label {dict(labelled_df.dtypes)['label']}, below bigint"
        thresholds_df = create_small_dataframe(
            docs.sparkSession, list(thresholds.items()), schema
        )
        hashed_df = labelled_df.withColumn(
            "draw", F.pmod(F.xxhash64(F.lit("examples"), "doc_id"), F.lit(_DRAWS))
        )
        return hashed_df.join(F.broadcast(thresholds_df), "label").filter(
            "draw < below"
        )

    # Oversample and build a histogram of the hashes, then lower each threshold to the last bucket within the cap.
    initial_thresholds = {
        label: int(_DRAWS * min(1, (2 * max_per_label + 50) / total))
        for label, total in label_counts.items()
    }
    buckets = sample_by_threshold(initial_thresholds).groupBy(
        "label", F.expr(f"draw * {_STEPS} div below")
    )
    thresholds, cumulative_counts = {}, Counter()
    for label, _, count, max_hash in sorted(
        buckets.agg(F.count("*"), F.max("draw")).collect()
    ):
        cumulative_counts[label] += count
        if cumulative_counts[label] <= max_per_label:
            thresholds[label] = max_hash + 1
    sampled_ids_df = sample_by_threshold(thresholds).select("doc_id", "label")

    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    sample_df = texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return LabelledSample(
        scratch.keep(
            sample_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        ),
        label_counts,
    )
