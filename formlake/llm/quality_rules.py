"""Quality rules with adaptive thresholds per language and source.

German words are longer than English ones, and manuals contain more digits than novels. Instead of using
fixed cutoffs, each document is therefore compared with others from the same language and source.

The distribution of each metric is stored as a DDSketch (Masson, Rim and Lee, 2019): counts in geometrically
growing bins, which give every quantile to within 1% relative error. A sketch is a plain table. Sketches merge
by summing counts, exactly and in any order, so they can be combined across tasks, sources and batches.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.text_statistics import compute_ratios, statistics
from formlake.operators.relational import union_all
from formlake.scratch import Scratch

GROUP = ("lang", "source")

_BIN_GROWTH_FACTOR = 1.02
_MIN_BIN_VALUE = 1e-4


class Rule(NamedTuple):
    """Minimum tolerance for a metric ``below`` and ``above`` its group's median; None leaves that side unbounded.

    This floor applies to groups with little variance. The tolerance derived from the spread is usually larger.
    """

    below: float | None = None
    above: float | None = None


RULES = {
    "word_length": Rule(below=1.5, above=2.5),
    "letter_share": Rule(below=0.2),
    "letter_word_share": Rule(below=0.2),
    "symbol_share": Rule(above=0.03),
    "capital_share": Rule(above=0.2),
    "doubled_word_share": Rule(above=0.15),
    "repeat_word_share": Rule(above=0.25),
    "dup_line_share": Rule(above=0.4),
}


def build_sketches(stats_df: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Build ``(lang, source, measure, bin, size)`` sketches from ``lang``, ``source`` and the ``counts`` struct.

    Documents that fail the base rules are excluded so that they cannot widen the thresholds.
    """
    ratios = compute_ratios(F.col("counts"))
    bins = [
        F.struct(
            F.lit(name).alias("measure"),
            F.ceil(F.log(_BIN_GROWTH_FACTOR, ratios[name] / _MIN_BIN_VALUE + 1)).alias(
                "bin"
            ),
        )
        for name in rules
    ]
    binned = stats_df.filter(~_fails_base_rules(F.col("counts"))).select(
        *GROUP, F.inline(F.array(*bins))
    )
    return binned.groupBy(*binned.columns).agg(F.count("*").alias("size"))


def merge(*sketches: DataFrame) -> DataFrame:
    """Merge ``sketches`` by summing their bin counts."""
    return (
        union_all(sketches)
        .groupBy(*GROUP, "measure", "bin")
        .agg(F.sum("size").alias("size"))
    )


def compute_quantiles(sketches: DataFrame) -> DataFrame:
    """Return ``size`` and the quantiles ``p25``, ``p50`` and ``p75`` of each metric at three rollup levels.

    ``pooled`` is 0 for a language and source, 1 for a language across all sources, and 2 for the whole corpus.
    """
    grouping_sets = [[*GROUP[:n_keys], "measure", "bin"] for n_keys in (2, 1, 0)]
    rollup = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        sum(map(F.grouping, GROUP)).alias("pooled"), F.sum("size").alias("size")
    )
    keys = ["pooled", *GROUP, "measure"]
    window = Window.partitionBy(*keys)
    cdf = rollup.withColumn(
        "reached",
        F.sum("size").over(window.orderBy("bin")) / F.sum("size").over(window),
    )
    value = (
        F.greatest(
            F.exp((F.col("bin") - 0.5) * math.log(_BIN_GROWTH_FACTOR)) - 1, F.lit(0)
        )
        * _MIN_BIN_VALUE
    )
    quantiles = (
        F.min(F.when(F.col("reached") >= pct / 100, value)).alias(f"p{pct}")
        for pct in (25, 50, 75)
    )
    return cdf.groupBy(*keys).agg(F.sum("size").alias("size"), *quantiles)


def compute_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    spread_factor: float = 8.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return ``(pooled, lang, source, limits)``, where ``limits`` maps each metric to ``low`` and ``high`` bounds.

    Each bound is ``spread_factor`` times as far from the median as the quartile on that side. Unlike a percentile
    cutoff, this drops nothing from a clean source and is robust to outliers until they make up a quarter of a group.
    Groups with fewer than ``min_documents`` documents are omitted.
    """
    median = F.col("p50")

    def tolerance(side: str, quartile: str) -> Column:
        floors = (
            F.when(F.col("measure") == name, getattr(rule, side)).cast("double")
            for name, rule in rules.items()
        )
        floor = F.coalesce(*floors)
        return F.when(
            floor.isNotNull(),
            F.greatest(floor, spread_factor * F.abs(F.col(quartile) - median)),
        )

    limits = F.struct(
        (median - tolerance("below", "p25")).alias("low"),
        (median + tolerance("above", "p75")).alias("high"),
    )
    return (
        compute_quantiles(sketches)
        .filter(F.col("size") >= min_documents)
        .groupBy("pooled", *GROUP)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", limits))).alias(
                "limits"
            )
        )
    )


def evaluate_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, limits: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, lang, source``, text statistics, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    A document fails the base rules if it has fewer than 20 words or over 30% of them are in repeated passages, so
    null and empty texts fail. It is kept if it passes the base rules and all ``rules``; bounds are inclusive.
    ``limits`` defaults to :func:`compute_thresholds` over all of ``docs``. A group without limits falls back to
    those of its language, then those of the corpus, then the base rules alone. A null language or source forms its
    own group. Texts are never truncated. Duplicate rows are each counted and evaluated, other columns are ignored,
    and empty input produces empty output.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    df = scratch.keep(docs.select("doc_id", *GROUP, statistics("text").alias("counts")))
    limits = scratch.keep(
        compute_thresholds(build_sketches(df, rules), rules)
        if limits is None
        else limits
    )
    # Wrap language and source in a struct to make the join null-safe.
    df = df.withColumn("group", F.struct(*GROUP))
    df = df.join(
        scratch.keep(_resolve_group_limits(df.select("group").distinct(), limits)),
        "group",
    )

    ratios = compute_ratios(F.col("counts"))
    bounds = F.col("limits")
    failures = (
        F.when(
            (ratios[name] < bounds[name].low) | (ratios[name] > bounds[name].high), name
        )
        for name in rules
    )
    df = df.withColumns(
        {
            "base_failed": _fails_base_rules(F.col("counts")),
            "failed_rules": F.concat_ws(",", *failures),
        }
    )
    passed = ~F.col("base_failed") & (F.col("failed_rules") == "")
    return df.select(
        "doc_id",
        *GROUP,
        "counts.*",
        "base_failed",
        passed.alias("kept"),
        "failed_rules",
    )


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, limits: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_rules`, unchanged. If a row fails, all rows with its id are dropped."""
    failing = (
        evaluate_rules(docs, rules, limits)
        .filter("NOT kept")
        .select("doc_id")
        .alias("failing")
    )
    return docs.alias("docs").join(
        failing, F.expr("docs.doc_id <=> failing.doc_id"), "left_anti"
    )


def _resolve_group_limits(groups: DataFrame, limits: DataFrame) -> DataFrame:
    """Return ``(group, limits)``, falling back from group-level to language-level to corpus-level limits."""
    group_limits = limits.filter("pooled = 0").select(
        F.struct(*GROUP).alias("group"), F.col("limits").alias("own")
    )
    lang_limits = limits.filter("pooled = 1").selectExpr(
        "lang", "limits AS of_language"
    )
    corpus_limits = limits.filter("pooled = 2").select("limits").scalar()
    joined = groups.join(group_limits, "group", "left").join(
        lang_limits, F.col("group.lang").eqNullSafe(F.col("lang")), "left"
    )
    return joined.select(
        "group", F.coalesce("own", "of_language", corpus_limits).alias("limits")
    )


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < 20) | (
        100 * counts["n_repeat_words"] > 30 * counts["n_words"]
    )
