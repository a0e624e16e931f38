"""Format display labels for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_caption(form_id: Column, title: Column) -> Column:
    """Format a caption as ``«id» title``. The id is still shown if the title is null."""
    return F.concat(F.lit("«"), form_id, F.lit("» "), F.coalesce(title, F.lit("")))


def duration_label(seconds: Column) -> Column:
    """Format a duration as minutes and seconds, e.g. ``02m05s``. Negative durations return null.

    Rounds to microseconds first to remove floating-point error, so a mean of 59.9999999 shows as a full minute.
    """
    total_seconds = F.floor(F.round(seconds, 6))
    return F.when(
        total_seconds >= 0,
        F.format_string("%02dm%02ds", F.floor(total_seconds / 60), total_seconds % 60),
    )


def percent_label(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts as a percentage with two decimals, e.g. ``66.67%``.

    Rounds half to even using integer arithmetic, because a double can't distinguish an exact tie
    from nearby values.
    """
    scaled = numerator * 10_000
    quotient = F.call_function("div", scaled, denominator)
    twice_remainder = 2 * (scaled % denominator)
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    basis_points = quotient + round_up.cast("bigint")
    return F.format_string("%d.%02d%%", F.floor(basis_points / 100), basis_points % 100)
