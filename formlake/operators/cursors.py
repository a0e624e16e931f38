"""The two high watermarks of an incremental sync, and audits of late data and sync latency.

Submitted responses are requested from the latest stored submission time, and all others from the
latest stored landing time. By default, both watermarks are global across forms.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.times import (
    EPOCH,
    MINUTES_PER_DAY,
    seconds_between,
    time_literal,
    time_slot,
)
from formlake.operators.flatten import response_dedup_order
from formlake.operators.ordering import with_lag
from formlake.operators.payloads import filter_usable
from formlake.operators.relational import look_up, union_all

_TIME_COLUMNS = ("landed", "submitted")


@dataclass(frozen=True)
class Cursors:
    """The start timestamps of a sync. The defaults correspond to an empty warehouse.

    If ``by_form`` is set, each form uses its own row in that table instead of the global timestamps.
    """

    landed: datetime = EPOCH
    submitted: datetime = EPOCH
    by_form: DataFrame | None = field(default=None, compare=False, repr=False)


def _high_watermark(time: str, look_back: timedelta = timedelta()) -> Column:
    return F.coalesce(F.max(time) - F.lit(look_back), time_literal(EPOCH)).alias(
        f"{time}_cursor"
    )


def read_cursors(
    responses: DataFrame, per_form: bool = False, look_back: timedelta = timedelta()
) -> Cursors:
    """Return the latest stored timestamps, minus ``look_back`` to allow for late-arriving responses."""
    watermarks = [_high_watermark(time, look_back) for time in _TIME_COLUMNS]
    return Cursors(
        *responses.agg(*watermarks).first(),
        responses.groupBy("form").agg(*watermarks) if per_form else None,
    )


def with_cursor(df: DataFrame, cursors: Cursors, output_col: str) -> DataFrame:
    """Add ``output_col`` with the cursor that applies to each row's ``form`` and ``completed`` values."""
    if cursors.by_form is None:
        joined = df
        landed = time_literal(cursors.landed)
        submitted = time_literal(cursors.submitted)
    else:
        joined = look_up(df, cursors.by_form, ["form"], "left")
        landed, submitted = (
            F.coalesce(f"{time}_cursor", time_literal(EPOCH)) for time in _TIME_COLUMNS
        )
    return joined.select(
        *df.columns,
        F.when(F.col("completed"), submitted).otherwise(landed).alias(output_col),
    )


def _is_behind_cursor(cursor_col: str) -> Column:
    """Return whether the API would filter out this record. Records without a valid timestamp pass."""
    return F.coalesce(F.col("cursor_time") < F.col(cursor_col), F.lit(False))


def since(records: DataFrame, cursors: Cursors) -> DataFrame:
    """Return records at or after their cursor. The bound is inclusive because loading is idempotent."""
    return (
        with_cursor(records, cursors, "cursor")
        .filter(~_is_behind_cursor("cursor"))
        .drop("cursor")
    )


def form_cursors(forms: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the per-form cursors and their lag behind the global cursors."""
    timestamps = union_all(
        [responses.select("form", *_TIME_COLUMNS), forms.selectExpr("id AS form")]
    )
    per_form_cursors = timestamps.groupBy("form").agg(
        *map(_high_watermark, _TIME_COLUMNS)
    )
    global_cursors = responses.agg(
        F.struct(*map(_high_watermark, _TIME_COLUMNS))
    ).scalar()
    lags = {
        time: seconds_between(F.col(f"{time}_cursor"), F.col(f"shared.{time}_cursor"))
        for time in _TIME_COLUMNS
    }
    return per_form_cursors.withColumn("shared", global_cursors).select(
        *per_form_cursors.columns,
        *(
            F.col(f"shared.{time}_cursor").alias(f"global_{time}")
            for time in _TIME_COLUMNS
        ),
        *(lag.alias(f"{time}_lag") for time, lag in lags.items()),
    )


def find_late_responses(
    response_items: DataFrame, stored_responses: DataFrame
) -> DataFrame:
    """Return responses missing from ``stored_responses`` that the next incremental sync would skip.

    ``caught_per_form`` indicates whether per-form cursors would have included any record of the response.
    """
    cursors = read_cursors(stored_responses, per_form=True)
    records = with_cursor(
        filter_usable(response_items),
        Cursors(cursors.landed, cursors.submitted),
        "shared_cursor",
    )
    return (
        with_cursor(records, cursors, "own_cursor")
        .groupBy(F.col("response_id").alias("id"))
        .agg(
            F.min_by(
                F.struct("form", "landed", "submitted"), response_dedup_order()
            ).alias("best"),
            F.min("fetched_at").alias("first_fetched"),
            F.bool_or(~_is_behind_cursor("own_cursor")).alias("caught_per_form"),
            F.bool_and(_is_behind_cursor("shared_cursor")).alias("late"),
        )
        .filter("late")
        .join(stored_responses, "id", "left_anti")
        .select("id", "best.*", "first_fetched", "caught_per_form")
    )


def sync_delay(responses: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Return the time since the previous run and the submission-to-sync latency for each sync run.

    Each submission is assigned to the first run at or after it. This as-of join is rewritten as an
    equi-join by exploding each run into the days it covers. Submissions are pre-aggregated by timestamp.
    """

    def day_bucket(time: str) -> Column:
        return time_slot(F.col(time), MINUTES_PER_DAY)

    run_starts = sync_log.groupBy(F.col("timestamp").alias("run_time")).agg(
        F.min("id").alias("run_id")
    )
    runs = with_lag(
        run_starts.dropna(),
        [],
        day_bucket("run_time"),
        ["run_time"],
        "run_time",
        "previous",
    )
    first_day = F.coalesce(day_bucket("previous"), day_bucket("run_time"))
    run_days = runs.withColumn(
        "covered_day", F.explode(F.sequence(first_day, day_bucket("run_time")))
    )

    # Assign submissions that predate the first run to that run's day bucket.
    first_run_day = sync_log.agg(F.min(day_bucket("timestamp"))).scalar()
    submission_counts = (
        responses.groupBy("submitted")
        .count()
        .dropna()
        .withColumn("day", F.greatest(day_bucket("submitted"), first_run_day))
    )
    submitted = F.col("submitted")
    count = F.col("count")
    join_condition = (
        (F.col("day") == F.col("covered_day"))
        & (submitted <= F.col("run_time"))
        & (F.col("previous").isNull() | (submitted > F.col("previous")))
    )
    latency = seconds_between(submitted, F.col("run_time"))
    latency_stats = (
        run_days.join(submission_counts, join_condition)
        .groupBy("run_id")
        .agg(
            F.sum(count).alias("submissions"),
            (F.sum(latency.cast("double") * count) / F.sum(count)).alias("avg_wait"),
            F.max(latency).alias("max_wait"),
        )
    )
    gap = seconds_between(F.col("previous"), F.col("run_time")).alias("gap_seconds")
    return (
        runs.select("run_id", "run_time", gap)
        .join(latency_stats, "run_id", "left")
        .fillna(0, ["submissions"])
    )
