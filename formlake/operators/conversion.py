"""Form conversion metrics: landing-to-submission rates and completion times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.labels import duration_label, form_caption, percent_label
from formlake.functions.times import closing_monday, completion_seconds, time_slot
from formlake.functions.values import url_host
from formlake.operators.ordering import fill_date_gaps, with_row_numbers


def filter_tracked_forms(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Filter responses to the forms in ``tracked``. Listing a form more than once doesn't duplicate rows."""
    return responses.join(tracked.selectExpr("form_id AS form"), "form", "left_semi")


def daily(responses: DataFrame, exact: bool = False) -> DataFrame:
    """Aggregate landings, submissions, abandonment and mean completion seconds per form and landing date.

    By the report's convention, a day without any submission shows 0 for both ``abandoned`` and
    ``avg_time``. With ``exact``, all its landings count as abandoned and ``avg_time`` is null.
    ``responses`` may be a streaming DataFrame.
    """
    daily_stats = (
        responses.filter(F.col("landed").isNotNull())
        .groupBy("form", F.col("landed").cast("date").alias("date"))
        .agg(
            F.avg(completion_seconds()).alias("avg_time"),
            F.count("*").alias("landings"),
            F.count("submitted").alias("submissions"),
        )
    )
    landings = F.col("landings")
    submissions = F.col("submissions")
    daily_stats = daily_stats.withColumns(
        {"rate": submissions / landings, "abandoned": landings - submissions}
    )
    if exact:
        return daily_stats
    return daily_stats.withColumns(
        {
            name: F.when(submissions > 0, F.col(name)).otherwise(0)
            for name in ("avg_time", "abandoned")
        }
    )


def with_title(df: DataFrame, forms: DataFrame) -> DataFrame:
    """Add the form's title after the ``form`` column; null if the form is missing from ``forms``."""
    other_columns = [column for column in df.columns if column != "form"]
    titles = forms.selectExpr("id AS form", "title")
    return df.join(titles, "form", "left").select("form", "title", *other_columns)


def weekly(daily_stats: DataFrame) -> DataFrame:
    """Roll up :func:`daily` rows into Tuesday-to-Monday weeks, including empty weeks.

    ``date`` is the week-ending Monday. Days are weighted equally in ``avg_time``.
    """
    weekly_stats = daily_stats.groupBy(
        "form", closing_monday(F.col("date")).alias("date")
    ).agg(
        F.sum("abandoned").alias("abandoned"),
        F.sum("submissions").alias("submissions"),
        F.avg("avg_time").alias("avg_time"),
    )
    return fill_date_gaps(
        weekly_stats, ["form"], "date", 7, ["abandoned", "submissions"]
    )


def form_summary(daily_stats: DataFrame, forms: DataFrame) -> DataFrame:
    """Summarise each form's conversion rate and mean daily completion time, as numbers and display labels."""
    totals = daily_stats.groupBy("form").agg(
        F.sum("landings").alias("landings"),
        F.sum("submissions").alias("submissions"),
        F.avg("avg_time").alias("avg_time"),
    )
    landings = F.col("landings")
    submissions = F.col("submissions")
    return with_title(totals, forms).select(
        "form",
        landings,
        submissions,
        (100 * submissions / landings).alias("percent"),
        "avg_time",
        percent_label(submissions, landings).alias("percent_label"),
        duration_label(F.col("avg_time")).alias("time_label"),
        form_caption(F.col("form"), F.col("title")).alias("caption"),
    )


def completion_time_stats(daily_stats: DataFrame) -> DataFrame:
    """Compute the mean, exact median and sample standard deviation of each form's daily average completion times."""
    return daily_stats.groupBy("form").agg(
        F.count("*").alias("days"),
        F.avg("avg_time").alias("mean_time"),
        F.median("avg_time").alias("median_time"),
        F.stddev_samp("avg_time").alias("std_time"),
    )


def by_referer(responses: DataFrame) -> DataFrame:
    """Compute the conversion rate and exact median completion seconds per form and referring host.

    The median is computed from a histogram of whole seconds, so even for the highest-traffic form
    a window partition holds one row per distinct duration rather than one per response.
    """
    group_keys = ["form", "host"]
    histogram = responses.groupBy(
        "form",
        url_host(F.col("referer")).alias("host"),
        completion_seconds().alias("seconds"),
    ).agg(F.count("*").alias("landings"), F.count("submitted").alias("submissions"))

    bin_count = F.when(F.col("seconds").isNotNull(), F.col("landings"))
    running_window = Window.partitionBy(*group_keys).orderBy("seconds")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = F.sum(bin_count).over(running_window)
    midpoint = F.sum(bin_count).over(full_window) / 2
    median_candidate = F.when(
        midpoint.between(running_count - bin_count, running_count), F.col("seconds")
    )
    return (
        histogram.withColumn("middle", median_candidate)
        .groupBy(*group_keys)
        .agg(
            F.sum("landings").alias("landings"),
            F.sum("submissions").alias("submissions"),
            (F.sum("submissions") / F.sum("landings")).alias("rate"),
            F.avg("middle").alias("median_seconds"),
        )
    )


def visit_sessions(responses: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionise landings per form and IP address, splitting on inactivity longer than ``gap_minutes``.

    Landings in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated
    before the shuffle; the window then sees one row per bucket, even for a high-traffic address. A
    response with a null IP address gets its own session.
    """
    visitor_keys = ["form", "ip_address", "loner"]
    time_buckets = (
        responses.filter(F.col("landed").isNotNull())
        .withColumn("loner", F.when(F.col("ip_address").isNull(), F.col("id")))
        .groupBy(*visitor_keys, time_slot(F.col("landed"), gap_minutes).alias("slot"))
        .agg(
            F.min(F.struct("landed", "id")).alias("opening"),
            F.max("landed").alias("last_landed"),
            F.count("*").alias("landings"),
            F.count("submitted").alias("submissions"),
        )
    )
    visitor_window = Window.partitionBy(*visitor_keys).orderBy("slot")
    inactivity_gap = F.col("opening.landed") - F.lag("last_landed").over(visitor_window)
    sessions = (
        time_buckets.withColumn(
            "restarts", inactivity_gap > F.make_dt_interval(mins=F.lit(gap_minutes))
        )
        .withColumn("session", F.count_if("restarts").over(visitor_window))
        .groupBy(*visitor_keys, "session")
        .agg(
            F.min("opening").alias("opening"),
            F.max("last_landed").alias("last_landed"),
            F.sum("landings").alias("landings"),
            F.sum("submissions").alias("submissions"),
        )
    )
    return sessions.selectExpr(
        "opening.id AS session_id",
        "form",
        "ip_address",
        "opening.landed AS first_landed",
        "last_landed",
        "landings",
        "submissions",
    )


def number_responses_by_time(responses: DataFrame) -> DataFrame:
    """Assign global row numbers by landing time and by submission time; nulls last, ties broken by id."""
    numbered = responses.select("id", "form", "landed", "submitted")
    for time_column in ("landed", "submitted"):
        numbered = with_row_numbers(
            numbered, [F.asc_nulls_last(time_column), "id"], f"{time_column}_place"
        )
    return numbered
