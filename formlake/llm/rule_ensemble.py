"""An interpretable quality classifier built from a short list of rules over text statistics.

Shallow trees generate candidate rules: every path from a root to a node is a conjunction of comparisons. A lasso
logistic regression then shrinks most weights to zero (Friedman and Popescu, "Predictive Learning via Rule
Ensembles", 2008). The remaining rules compile to one column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.llm import logistic
from formlake.llm.examples import sample_examples
from formlake.llm.text_statistics import compute_ratios, statistics
from formlake.scratch import Scratch

_BRANCH = re.compile(
    r"^ {4}( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...]

    @classmethod
    def of_path(cls, path: list[Condition]) -> Rule:
        """Build a rule from a tree path, keeping the last (tightest) condition for each feature and direction."""
        return cls(
            tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))
        )

    def holds(self, features: Mapping[str, Column | np.ndarray]) -> Column | np.ndarray:
        masks = (
            features[name] > limit if above else features[name] <= limit
            for name, above, limit in self.conditions
        )
        return reduce(and_, masks)

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {'>' if above else '<='} {limit:.4g}"
            for name, above, limit in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality. Texts are never truncated, and null scores as empty.

        A feature equal to a rule's threshold counts as below it. Identical texts get the same score.
        """
        return F.transform(F.array(statistics(text)), self.score_counts)[0]

    def score_counts(self, counts: Column) -> Column:
        """Compute :meth:`score` from a precomputed :func:`statistics` struct, using only built-in expressions."""
        features = _features(counts)
        terms = (
            F.when(rule.holds(features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            f"{weight:+.2f} {rule}"
            for rule, weight in [("always", self.intercept), *ranked_rules]
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 10_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit an ensemble on at most ``per_label`` documents per class of ``labels.quality`` (1 is good, 0 is bad).

    Examples are reweighted to match the true class priors. A higher ``penalty`` yields fewer rules.
    Null labels and ids are ignored; a duplicate id counts once, as positive if any of its labels is. Other columns
    are ignored. If either class has no examples, the model has no rules and gives every text the same score.
    """
    labels = labels.select("doc_id", F.col("quality").cast("boolean").cast("int"))
    with Scratch(docs.sparkSession, "rules") as scratch:
        examples, class_counts = sample_examples(
            docs, labels, "quality", per_label, scratch
        )
        if len(class_counts) < 2:
            return RuleEnsemble(
                math.log(
                    (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 0.5)
                ),
                {},
            )
        features = _features(F.col("counts"))
        stats_df = examples.select(
            "doc_id", "label", statistics("text").alias("counts")
        )
        # Collect only about a dozen features per sampled document, in a fixed order so training is deterministic.
        values = F.array(*features.values()).alias("values")
        sample = stats_df.select("doc_id", "label", values).toArrow().sort_by("doc_id")

    is_positive = sample["label"].to_numpy() == 1
    values = np.array(sample["values"].to_pylist()).reshape(-1, len(features))
    can_split = (
        is_positive.any() and not is_positive.all() and (values != values[0]).any()
    )
    rules = (
        _fit_forest_rules(docs.sparkSession, sample, list(features), trees, depth)
        if can_split
        else []
    )
    columns = dict(zip(features, values.T))
    design_matrix = np.column_stack(
        [np.ones(len(is_positive), bool), *(rule.holds(columns) for rule in rules)]
    )
    weights = logistic.class_prior_weights(
        is_positive, class_counts[1], class_counts[0]
    )
    intercept, *coefs = logistic.fit(
        design_matrix, is_positive, weights, lasso=penalty * len(is_positive)
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, coefs) if weight}
    )


def _fit_forest_rules(
    spark: SparkSession, sample: pa.Table, features: list[str], trees: int, depth: int
) -> list[Rule]:
    """Fit a random forest and return its distinct rules, shortest first."""
    df = (
        spark.createDataFrame(sample)
        .coalesce(1)
        .select("label", array_to_vector(F.col("values")).alias("features"))
    )
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, minInstancesPerNode=2, seed=0
    )
    model = forest.fit(df)
    rules = list(parse_tree_rules(model.toDebugString, features))
    if len(rules) != model.totalNumNodes - trees:
        raise RuntimeError(
            "MLlib describes its trees in an unknown format, so their rules can't be read"
        )
    return sorted(set(rules), key=lambda rule: (len(rule.conditions), rule))


def parse_tree_rules(description: str, features: list[str]) -> Iterator[Rule]:
    """Yield a rule for each non-root node in an MLlib forest's debug string, where indentation encodes depth."""
    path = []
    for indent, feature, comparison, threshold in _BRANCH.findall(description):
        path[len(indent) :] = [
            Condition(features[int(feature)], comparison == ">", float(threshold))
        ]
        yield Rule.of_path(path)


def _features(counts: Column) -> dict[str, Column]:
    return {"n_words": counts["n_words"].cast("double")} | compute_ratios(counts)
