"""Version history of form items, with a validity period for each version (SCD Type 2).

Each form has a sequence of *snapshots*: its stored items, then each fetched definition. An item's content emits a +1
event at its snapshot's time and a -1 event at the next snapshot's. If the content is unchanged, the events at that time
cancel out during aggregation, so the window only processes actual changes, however often a form is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.times import time_slot
from formlake.operators.flatten import flatten_definition_items
from formlake.operators.ordering import with_lag
from formlake.operators.payloads import filter_usable
from formlake.operators.relational import (
    first_per_key,
    last_per_key,
    look_up,
    union_all,
)
from formlake.schemas import FORM_ITEMS
from formlake.scratch import Scratch

_CONTENT_COLUMNS = [
    column for column in FORM_ITEMS.columns if column not in ("form", "id")
]


def build_item_versions(form_items: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which an item is unchanged, with ``version`` starting at 1.

    ``valid_from`` is the version's first fetch time, or null if it originates in the stored ``form_items``.
    ``valid_to`` is the time of the fetch that closed it and ``ended`` the reason (``changed`` or ``removed``); both are
    null for current versions. Failed fetches are ignored, and only the last fetch per timestamp is used. Forms that
    share an item id have separate histories.
    """
    fetches = filter_usable(definitions).select(
        "form", "fetched_at", "fetch_id", "hidden", "fields"
    )
    snapshots = last_per_key(fetches, ["form", "fetched_at"], ["fetch_id"])
    hour_bucket = time_slot(F.col("fetched_at"), 60)
    latest_first = [F.desc("fetched_at")]
    snapshots = with_lag(
        snapshots, ["form"], hour_bucket, latest_first, "fetched_at", "until"
    )
    snapshots = Scratch(form_items.sparkSession, "item-states").keep(snapshots)

    fetched = first_per_key(
        flatten_definition_items(snapshots), ["form", "fetched_at", "id"], ["position"]
    )
    stored = look_up(
        form_items,
        snapshots.groupBy("form").agg(F.min("fetched_at").alias("until")),
        ["form"],
        "left",
    )
    item_snapshots = union_all([stored, fetched]).withColumn(
        "content", F.struct(*_CONTENT_COLUMNS)
    )
    events = item_snapshots.selectExpr(
        "form", "id", "content", "stack(2, fetched_at, 1, until, -1) AS (time, step)"
    )
    changes = (
        events.filter("step = 1 OR time IS NOT NULL")
        .groupBy("form", "id", "time", "content")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
        .groupBy("form", "id", "time")
        .agg(F.max(F.when(F.col("step") == 1, F.col("content"))).alias("content"))
    )

    window = Window.partitionBy("form", "id").orderBy(F.asc_nulls_first("time"))
    valid_to = F.lead("time").over(window)
    end_reason = F.when(F.lead("content").over(window).isNotNull(), "changed").when(
        valid_to.isNotNull(), "removed"
    )
    scd_columns = {
        "version": F.count("content").over(window).cast("int"),
        "valid_to": valid_to,
        "ended": end_reason,
    }
    versions = changes.withColumns(scd_columns).filter(F.col("content").isNotNull())
    return versions.selectExpr(
        "form", "id", "version", "time AS valid_from", "valid_to", "ended", "content.*"
    )
