"""Column expressions for calculating the Net Promoter Score (NPS)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Question types that ask for a recommendation score from 0 to 10.
RECOMMENDATION_TYPES = ("nps", "opinion_scale")

# Thresholds for the three NPS buckets. Scores strictly between 8 and 9 have no bucket.
MIN_PASSIVE_SCORE = 7
MAX_PASSIVE_SCORE = 8
MIN_PROMOTER_SCORE = 9

NPS_COUNT_COLUMNS = ("detractors", "passives", "promoters", "total")


def bucket(score: Column) -> Column:
    """Classify a score as ``detractor``, ``passive``, ``promoter`` or null, including scores outside 0 to 10."""
    return (
        F.when(score < MIN_PASSIVE_SCORE, "detractor")
        .when(score <= MAX_PASSIVE_SCORE, "passive")
        .when(score >= MIN_PROMOTER_SCORE, "promoter")
    )


def nps_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions for :data:`NPS_COUNT_COLUMNS` over the ``score`` and ``answered`` columns.

    ``total`` counts all answered rows, including those with no bucket.
    """
    score = F.col("score")
    return {
        "detractors": F.count_if(score < MIN_PASSIVE_SCORE),
        "passives": F.count_if(score.between(MIN_PASSIVE_SCORE, MAX_PASSIVE_SCORE)),
        "promoters": F.count_if(score >= MIN_PROMOTER_SCORE),
        "total": F.count_if(F.col("answered")),
    }


def count_buckets() -> list[Column]:
    """Return :func:`nps_count_exprs` as aliased columns for use in ``agg``."""
    return [expr.alias(name) for name, expr in nps_count_exprs().items()]


def sum_buckets() -> list[Column]:
    """Return aggregate expressions that roll up :data:`NPS_COUNT_COLUMNS` from a finer grain."""
    return [F.sum(name).alias(name) for name in NPS_COUNT_COLUMNS]


def net_promoter_score(
    promoters_col: str = "promoters",
    detractors_col: str = "detractors",
    total_col: str = "total",
) -> Column:
    """Compute the NPS as a fraction from -1 to 1, or null if there are no answers."""
    return F.try_divide(F.col(promoters_col) - F.col(detractors_col), F.col(total_col))
