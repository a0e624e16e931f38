"""Cached high-water marks for the responses table, to avoid a full scan on every sync.

The latest timestamps are cached with the ids of their rows and the table version they cover. Loads are immutable, so
later runs read only newer loads. A new load can lower a high-water mark only by editing the row that set it. In that
case, or when the table has been overwritten (for example by a deletion), the mark is recomputed with a scan. The cache
is only an optimization: even after an interrupted run, the cursors match those from a full scan.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.times import EPOCH, time_literal
from formlake.operators.cursors import Cursors
from formlake.scratch import Scratch
from formlake.warehouse.loads import LoadPartitionedTable, TableVersion

FORM_HIGH_WATER_MARKS = "response_marks"

_TIMESTAMP_COLUMNS = ("landed", "submitted")
_HIGH_WATER_PROPERTY = "formlake.marks"


def get_stored_cursors(
    responses: LoadPartitionedTable,
    per_form: bool = False,
    lookback: timedelta = timedelta(),
    update_cache: bool = True,
) -> Cursors:
    """Return the same cursors as :func:`formlake.operators.cursors.read_cursors`. Writes only if ``update_cache``."""
    global_cursors = (
        EPOCH if time is None else time - lookback
        for time in _get_global_cursors(responses, update_cache)
    )
    if not per_form:
        return Cursors(*global_cursors)
    cursor_columns = (
        F.coalesce(F.col(f"{name}.time") - F.lit(lookback), time_literal(EPOCH))
        for name in _TIMESTAMP_COLUMNS
    )
    form_cursors = _get_form_cursors(responses, update_cache).select(
        "form", *cursor_columns
    )
    return Cursors(
        *global_cursors,
        form_cursors.toDF("form", *(f"{name}_cursor" for name in _TIMESTAMP_COLUMNS)),
    )


def _cursor_candidates(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project each row to its form and two candidate high-water marks, each a ``(time, id)`` struct."""
    marks = (
        F.when(F.isnotnull(name), F.struct(F.col(name).alias("time"), "id")).alias(name)
        for name in _TIMESTAMP_COLUMNS
    )
    return df.select("form", *marks, *extra_columns)


def _max_cursor_columns() -> list[Column]:
    return [F.max(name).alias(name) for name in _TIMESTAMP_COLUMNS]


def _read_cache_metadata(
    responses: LoadPartitionedTable, name: str, version: TableVersion
) -> dict | None:
    """Return the cache metadata on table or view ``name``, if it refers to the responses' current backing table."""
    metadata = json.loads(
        responses.catalog.properties(name).get(_HIGH_WATER_PROPERTY, "{}")
    )
    return metadata if metadata.get("store") == version.store else None


def _get_global_cursors(
    responses: LoadPartitionedTable, update_cache: bool
) -> list[datetime | None]:
    version, marks = responses.version(), None
    if metadata := _read_cache_metadata(responses, responses.name, version):
        cached = {
            name: (datetime.fromisoformat(time), row_id)
            for name, (time, row_id) in metadata["marks"].items()
        }
        invalidates_cache = F.lit(False)
        for name, (time, row_id) in cached.items():
            invalidates_cache |= (F.col("id") == row_id) & (
                F.isnull(name) | (F.col(name) < time_literal(time))
            )
        candidates = _cursor_candidates(
            responses.loaded_after(metadata["load"]),
            invalidates_cache.alias("moves_back"),
        )
        *new_marks, is_invalidated = candidates.agg(
            *_max_cursor_columns(), F.bool_or("moves_back")
        ).first()
        if not is_invalidated:
            marks = [
                max(filter(None, [cached.get(name), mark]), default=None)
                for name, mark in zip(_TIMESTAMP_COLUMNS, new_marks)
            ]
    if marks is None:
        marks = (
            _cursor_candidates(responses.catalog.read(responses.name))
            .agg(*_max_cursor_columns())
            .first()
        )

    serialized_marks = {
        name: [mark[0].isoformat(), mark[1]]
        for name, mark in zip(_TIMESTAMP_COLUMNS, marks)
        if mark
    }
    if update_cache and metadata != (
        new_metadata := version._asdict() | {"marks": serialized_marks}
    ):
        responses.catalog.set_properties(
            responses.name, {_HIGH_WATER_PROPERTY: json.dumps(new_metadata)}, "VIEW"
        )
    return [mark and mark[0] for mark in marks]


def _get_form_cursors(responses: LoadPartitionedTable, update_cache: bool) -> DataFrame:
    catalog = responses.catalog
    version = responses.version()
    candidates = _cursor_candidates(catalog.read(responses.name))
    if catalog.exists(FORM_HIGH_WATER_MARKS) and (
        metadata := _read_cache_metadata(responses, FORM_HIGH_WATER_MARKS, version)
    ):
        cached = catalog.read(FORM_HIGH_WATER_MARKS)
        new_rows = responses.loaded_after(metadata["load"])
        unpivoted = cached.selectExpr(
            "form AS held_for",
            "stack(2, true, landed, false, submitted) AS (is_landing, mark)",
        )
        is_valid = F.expr(
            "form = held_for AND if(is_landing, landed, submitted) >= mark.time"
        ).eqNullSafe(True)
        stale_forms = (
            unpivoted.join(new_rows, F.expr("mark.id = id") & ~is_valid)
            .selectExpr("held_for AS form")
            .distinct()
        )
        stale_forms = Scratch(catalog.spark, "marks").keep(stale_forms)
        all_candidates = candidates
        candidates = cached.join(stale_forms, "form", "left_anti").union(
            _cursor_candidates(new_rows)
        )
        if not stale_forms.isEmpty():
            candidates = candidates.union(
                all_candidates.join(stale_forms, "form", "left_semi")
            )
    marks = candidates.groupBy("form").agg(*_max_cursor_columns())
    if not update_cache:
        return marks
    catalog.replace(FORM_HIGH_WATER_MARKS, marks)
    catalog.set_properties(
        FORM_HIGH_WATER_MARKS, {_HIGH_WATER_PROPERTY: json.dumps(version._asdict())}
    )
    return catalog.read(FORM_HIGH_WATER_MARKS)
