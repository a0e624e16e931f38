"""Approximate aggregations that scan once and shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions.times import completion_seconds
from formlake.operators.relational import explode_rollup_scopes

_MERGE_BUCKETS = 64


def estimate_distinct_visitors(
    responses: DataFrame, forms: DataFrame, precision: int = 13
) -> DataFrame:
    """Count landings and estimate distinct networks per form, per workspace and for the whole account.

    Rollups merge the per-form HyperLogLog sketches of 2**``precision`` buckets; the default has a
    standard error of about 1%. Networks are hashed first because the sketch ignores empty strings.
    """
    per_form = (
        responses.filter(F.col("ip_address").isNotNull())
        .groupBy("form")
        .agg(
            F.count("*").alias("landings"),
            F.hll_sketch_agg(F.xxhash64("ip_address"), precision).alias("networks"),
        )
        .join(forms.selectExpr("id AS form", "workspace"), "form", "left")
    )
    return (
        explode_rollup_scopes(per_form, "form")
        .groupBy("scope", "scope_id")
        .agg(
            F.sum("landings").alias("landings"),
            F.hll_sketch_estimate(F.hll_union_agg("networks")).alias("visitors"),
        )
    )


def estimate_completion_quantiles(
    responses: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 completion seconds per form, with a relative rank error within 1/``accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("seconds", list(quantiles.values()), accuracy)
    return (
        responses.select("form", completion_seconds().alias("seconds"))
        .dropna()
        .groupBy("form")
        .agg(
            F.count("*").alias("duration_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_frequent_answers(
    answers: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return the frequent values of each answer type, with estimated counts.

    Values with a relative frequency of at least ``min_support`` within their type are always reported,
    and those below half of that never are: the sketch is sized for an error under a quarter of
    ``min_support``, and the threshold lies midway. Partial sketches are merged in buckets first, so
    that no single task receives them all.
    """
    max_items_tracked = math.ceil(15 / min_support)
    top_k = math.ceil(2 / min_support)
    merge_bucket = (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    sketches = (
        answers.select("data_type_hint", "answer")
        .dropna()
        .select("*", merge_bucket)
        .groupBy("data_type_hint", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(answer, {max_items_tracked}) AS sketch"),
        )
        .groupBy("data_type_hint")
        .agg(
            F.sum("rows").alias("tag_total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        sketches.selectExpr(
            "data_type_hint",
            "tag_total",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
        )
        .filter(F.col("count") >= 0.75 * min_support * F.col("tag_total"))
        .selectExpr(
            "data_type_hint", "item AS answer", "tag_total", "count AS estimate"
        )
    )
