"""Backfill multiple days of recorded polls, with one logged run per day."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formlake.functions.times import time_literal
from formlake.operators import flatten, payloads
from formlake.operators.cursors import Cursors, since
from formlake.operators.relational import union_all
from formlake.scratch import Scratch
from formlake.session import create_small_dataframe
from formlake.warehouse.catalog import Warehouse

# In write order: responses go last because they advance the cursors.
_TABLES = ("answers", "responses")

_RUN_COLUMNS = """
    run_date date, log_id bigint, full_read boolean, landed_cursor timestamp_ntz, submitted_cursor timestamp_ntz,
    responses_fetched bigint, answers_fetched bigint, responses_added bigint, answers_added bigint,
    last_landing timestamp_ntz
"""


def run_schedule(
    warehouse: Warehouse,
    response_pages: DataFrame,
    full_read_weekday: int = calendar.SUNDAY,
) -> DataFrame:
    """Run one sync per fetch date, in date order, and return a summary row for each run.

    Each run reads only that date's pages and resumes from the cursors left by earlier runs,
    except on ``full_read_weekday``. Responses and answers are loaded without foreign key
    validation. The pages are flattened and the existing ids are read only once for all runs.
    """
    run_date = F.col("fetched_at").cast("date").alias("run_date")
    dates = sorted(
        row.run_date for row in response_pages.select(run_date).distinct().collect()
    )
    checkpoint = warehouse.bookmark(*_TABLES)
    runs = []
    log_id = None
    last_landing = None
    latest_cursors = warehouse.cursors()
    with Scratch(warehouse.spark, "schedule") as scratch:
        items_df = scratch.keep(
            payloads.response_items(response_pages, payloads.ANSWER_TEXT_SCHEMA)
        )
        dated_dfs = {
            name: df.select("*", run_date)
            for name, df in flatten.candidates(items_df).items()
        }
        candidate_dfs = scratch.keep_all(dated_dfs, "run_date")
        initial_ids = scratch.keep_all(
            {
                name: warehouse.with_ids(name, df.select("id").distinct()).select("id")
                for name, df in candidate_dfs.items()
            }
        )

        for day in dates:
            is_full_read = day.weekday() == full_read_weekday
            cursors = Cursors() if is_full_read else latest_cursors
            table_batches = []
            for name, df in candidate_dfs.items():
                daily_df = df.filter(F.col("run_date") == day)
                deduplicated_df = flatten.deduplicate_candidates(
                    daily_df if is_full_read else since(daily_df, cursors)
                )
                existing_ids = (
                    initial_ids[name]
                    .union(checkpoint.added(name).select("id"))
                    .withColumn("stored", F.lit(True))
                )
                table_batches.append(
                    deduplicated_df.join(existing_ids, "id", "left").withColumn(
                        "table", F.lit(name)
                    )
                )
            batch_df = scratch.advance("batch", union_all(table_batches))
            fetched_counts, inserted_counts, max_landed, latest_cursors = (
                _append_new_rows(warehouse, batch_df, latest_cursors)
            )
            log_id = warehouse.log_run(fetched_counts, max_landed, previous_id=log_id)
            last_landing = max_landed or last_landing
            run_counts = [
                counts[name]
                for counts in (fetched_counts, inserted_counts)
                for name in ("responses", "answers")
            ]
            runs.append(
                (
                    day,
                    log_id,
                    is_full_read,
                    cursors.landed,
                    cursors.submitted,
                    *run_counts,
                    last_landing,
                )
            )
    return create_small_dataframe(warehouse.spark, runs, _RUN_COLUMNS)


def _append_new_rows(
    warehouse: Warehouse, batch_df: DataFrame, cursors: Cursors
) -> tuple[dict[str, int], dict[str, int], datetime | None, Cursors]:
    """Append the rows of ``batch_df`` not flagged as ``stored`` to the table named in their ``table`` column.

    Returns the fetched and inserted row counts per table, the latest ``landed`` timestamp, and ``cursors``
    advanced by the inserted rows.
    """
    in_table = {name: F.col("table") == name for name in _TABLES}
    is_new = {
        name: condition & F.isnull("stored") for name, condition in in_table.items()
    }
    count_exprs = [
        F.struct(*(F.count_if(filters[name]).alias(name) for name in _TABLES))
        for filters in (in_table, is_new)
    ]
    cursor_exprs = [
        F.greatest(
            F.max(F.when(is_new["responses"], F.col(column))),
            time_literal(getattr(cursors, column)),
        )
        for column in ("landed", "submitted")
    ]
    fetched_counts, inserted_counts, max_landed, *cursor_values = batch_df.agg(
        *count_exprs, F.max("landed"), *cursor_exprs
    ).first()
    for name in _TABLES:
        if inserted_counts[name]:
            warehouse.append(name, batch_df.filter(is_new[name]))
    return (
        fetched_counts.asDict(),
        inserted_counts.asDict(),
        max_landed,
        Cursors(*cursor_values),
    )
