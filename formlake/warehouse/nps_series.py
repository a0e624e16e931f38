"""A materialized NPS time series with an incremental, per-question refresh that reports the changed rows.

``nps_series`` holds the rows of the ``nps_daily`` view along with their input columns. It is partitioned by a hash of
the form id. A refresh checks only the questions affected by new loads, recomputes those whose scored answers have
changed, and overwrites their partitions. Each partition is swapped atomically once all are written, so readers
always see a question's complete series, either old or new. An interrupted refresh is completed by the next one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.keys import fingerprint
from formlake.functions.scores import NPS_COUNT_COLUMNS
from formlake.operators import nps
from formlake.operators.nps import QUESTION_KEYS
from formlake.operators.relational import union_all
from formlake.schemas import Table, Tables
from formlake.scratch import Scratch
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.loads import TableVersion

NPS_SERIES = "nps_series"

_FINGERPRINT_COLUMNS = ("field_id", "response", "answered", "score")
_INPUT_COLUMNS = (
    *_FINGERPRINT_COLUMNS,
    "answer_id",
    "date",
    "field_name",
    "type",
    "form_title",
    "field_title",
)
_METRIC_COLUMNS = ("nps_ofdate", "totl_cumulative", "nps_cumulative")
_PARTS = "formlake.parts"
_VERSIONS = "formlake.versions"


def store_series(warehouse: Warehouse, parts: int = 64) -> None:
    """Build the series from scratch. With more partitions (``parts``), a refresh rewrites fewer unchanged rows."""
    versions = _versions(warehouse)
    series_df = nps.compute_daily(warehouse.tables(), _FINGERPRINT_COLUMNS).withColumn(
        "part", _partition_id(parts)
    )
    warehouse.drop_table(NPS_SERIES)
    layout_clause = f"PARTITIONED BY (part) TBLPROPERTIES ('{_PARTS}' = '{parts}')"
    warehouse.create_table(Table(NPS_SERIES, dict(series_df.dtypes)), layout_clause)
    warehouse.replace_partitions(
        NPS_SERIES, "part", [], _repartition_for_write(series_df)
    )
    warehouse.set_properties(NPS_SERIES, {_VERSIONS: json.dumps(versions)})


def refresh_series(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the series from the data tables and return one row per answer whose metrics changed.

    ``change`` is ``inserted``, ``deleted`` or, if any count differs, ``updated``. The main metrics have ``_before``
    and ``_after`` columns. A late-arriving answer updates its question's rows for that day and all later days.
    Changed titles and names are also applied to the series, but are not reported.
    """
    spark = warehouse.spark
    properties = warehouse.properties(NPS_SERIES)
    versions = _versions(warehouse)
    tables = warehouse.tables()
    series_df = warehouse.read(NPS_SERIES)
    partition_col = _partition_id(int(properties[_PARTS]))
    with Scratch(spark, "nps-series") as scratch:
        affected_fields = _find_affected_fields(
            warehouse, series_df, json.loads(properties.get(_VERSIONS, "{}")), versions
        )
        if affected_fields is not None:
            affected_fields = scratch.keep(affected_fields)
            tables, series_df = _filter_to_questions(
                tables, affected_fields
            ), series_df.join(affected_fields, "field_id", "left_semi")
        stale_questions = scratch.keep(_find_stale_questions(tables, series_df))
        stale_partitions = [
            partition
            for (partition,) in stale_questions.select(partition_col)
            .distinct()
            .collect()
        ]

        def read_existing(join_type: str) -> DataFrame:
            return (
                warehouse.read(NPS_SERIES)
                .filter(F.col("part").isin(stale_partitions))
                .join(stale_questions, QUESTION_KEYS, join_type)
            )

        before_df = scratch.keep(read_existing("left_semi"))
        if stale_partitions:
            recomputed_df = nps.compute_daily(
                _filter_to_questions(warehouse.tables(), stale_questions),
                _FINGERPRINT_COLUMNS,
            ).withColumn("part", partition_col)
            replacement_df = _repartition_for_write(
                union_all([recomputed_df, read_existing("left_anti")])
            )
            warehouse.replace_partitions(
                NPS_SERIES, "part", stale_partitions, replacement_df
            )
        changes_df = Scratch(spark, "nps-changes").keep(
            _diff_series(before_df, read_existing("left_semi"))
        )
    warehouse.set_properties(NPS_SERIES, {_VERSIONS: json.dumps(versions)})
    return changes_df


def _partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("form_id"), F.lit(parts)).cast("int")


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance and sort to write few files per partition while splitting skewed partitions across tasks."""
    return df.hint("rebalance", "part").sortWithinPartitions(
        "part", *QUESTION_KEYS, "date"
    )


def _versions(warehouse: Warehouse) -> dict[str, TableVersion]:
    return {name: table.version() for name, table in warehouse.data.items()}


def _filter_to_questions(tables: Tables, questions: DataFrame) -> Tables:
    keys_df = questions.withColumnsRenamed({"form_id": "form", "field_id": "field"})
    return tables._replace(
        answers=tables.answers.join(keys_df, keys_df.columns, "left_semi")
    )


def _find_affected_fields(
    warehouse: Warehouse,
    series_df: DataFrame,
    old_versions: dict,
    new_versions: dict[str, TableVersion],
) -> DataFrame | None:
    """Return each ``field_id`` that loads since ``old_versions`` may affect, or None (all) if a table was replaced."""
    if any(
        name not in old_versions
        or TableVersion(*old_versions[name]).store != version.store
        for name, version in new_versions.items()
    ):
        return None
    tables = warehouse.tables()
    deltas = Tables(
        *(
            table.loaded_after(TableVersion(*old_versions[name]).load)
            for name, table in warehouse.data.items()
        )
    )

    def filter_by_parent(
        df: DataFrame, foreign_key: str, parent_df: DataFrame
    ) -> DataFrame:
        return df.join(
            parent_df.selectExpr(f"id AS {foreign_key}"), foreign_key, "left_semi"
        )

    is_numeric = F.col("data_type_hint") == "number"
    affected_dfs = [
        deltas.answers.filter(is_numeric).select("field"),
        filter_by_parent(series_df, "answer_id", deltas.answers).select("field_id"),
        filter_by_parent(
            tables.answers.filter(is_numeric), "response", deltas.responses
        ).select("field"),
        deltas.form_items.select("id"),
        filter_by_parent(tables.form_items, "form", deltas.forms).select("id"),
    ]
    return union_all(df.toDF("field_id") for df in affected_dfs).distinct()


def _find_stale_questions(tables: Tables, series_df: DataFrame) -> DataFrame:
    """Return the questions whose inputs in ``series_df`` no longer match ``tables``.

    Fingerprints of identical rows cancel out under XOR, so each task shuffles only one value per question.
    """
    scored_df = (
        nps.get_submitted_numeric_answers(tables)
        .join(nps.get_questions(tables), QUESTION_KEYS)
        .withColumnRenamed("submitted", "date")
    )
    fingerprints = union_all(
        df.select(*QUESTION_KEYS, fingerprint(*_INPUT_COLUMNS).alias("print"))
        for df in (scored_df, series_df)
    )
    checksums = fingerprints.groupBy(*QUESTION_KEYS).agg(
        F.bit_xor("print.low").alias("low"), F.bit_xor("print.high").alias("high")
    )
    return checksums.filter("low != 0 OR high != 0").select(*QUESTION_KEYS)


def _diff_series(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    counts = F.struct(*NPS_COUNT_COLUMNS, *nps.CUMULATIVE_COLUMNS.values()).alias(
        "counts"
    )
    row_struct = F.struct("form_id", "field_name", "date", *_METRIC_COLUMNS, counts)
    old_df = before_df.select("answer_id", row_struct.alias("before"))
    new_df = after_df.select("answer_id", row_struct.alias("after"))
    joined_df = old_df.join(new_df, "answer_id", "full")
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .otherwise("updated")
    )
    return joined_df.filter("NOT before.counts <=> after.counts").select(
        "answer_id",
        *(
            F.coalesce("after", "before")[name].alias(name)
            for name in ("form_id", "field_name", "date")
        ),
        change_type.alias("change"),
        *(
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in _METRIC_COLUMNS
            for side in ("before", "after")
        ),
    )
