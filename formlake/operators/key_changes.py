"""Bulk deletes and key updates that cascade to all dependent rows.

Parquet tables don't enforce foreign keys, so these jobs implement ``ON DELETE CASCADE`` and
``ON UPDATE CASCADE``. The planned changes are materialised first. Each output table then depends
only on its own previous version, so the tables can be overwritten one at a time.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.functions.keys import answer_hash_input, long_key
from formlake.operators.graphs import chain_ends, reachable
from formlake.operators.relational import (
    find_matching_keys,
    last_per_key,
    look_up,
    union_all,
    with_column_evaluated_once,
)
from formlake.schemas import FOREIGN_KEYS, Tables
from formlake.scratch import Scratch
from formlake.session import run_in_parallel

# Maps each table name to the entity name used in requests.
ENTITIES = {"forms": "form", "form_items": "item", "responses": "response"}


class DeletionResult(NamedTuple):
    tables: Tables
    removed: DataFrame


class RekeyResult(NamedTuple):
    tables: Tables
    changed_cells: DataFrame
    refused: DataFrame


class KeyMigrationResult(NamedTuple):
    answers: DataFrame
    changes: DataFrame


def delete_cascading(tables: Tables, key_changes: DataFrame) -> DeletionResult:
    """Apply the ``delete`` requests. ``removed`` lists ``(table_name, id, requested)``.

    Only existing rows trigger a cascade: orphan rows that reference a nonexistent id are retained.
    """
    scratch = Scratch(key_changes.sparkSession, "delete")
    deletes = key_changes.filter(F.col("operation") == "delete")
    removed: dict[str, DataFrame] = {}

    def find_rows_to_delete(name: str, df: DataFrame) -> DataFrame:
        delete_keys = {
            key.column: removed[key.parent]
            for key in FOREIGN_KEYS
            if key.table == name != key.parent
        }
        is_requested = F.lit(False)
        if name in ENTITIES:
            delete_keys["id"] = (
                deletes.filter(F.col("entity") == ENTITIES[name])
                .selectExpr("old_id AS id")
                .distinct()
            )
            is_requested = F.col("hit_id").isNotNull()
        for column, ids in delete_keys.items():
            df = df.join(
                ids.selectExpr(f"id AS {column}", f"true AS hit_{column}"),
                column,
                "left",
            )
        is_matched = F.coalesce(*(f"hit_{column}" for column in delete_keys))
        return df.filter(is_matched).select("id", is_requested.alias("requested"))

    for name, df in tables.by_name().items():
        removed[name] = scratch.keep(find_rows_to_delete(name, df))
        if name == "form_items":
            removed[name] = scratch.keep(_with_descendants(removed[name], df))

    return DeletionResult(
        Tables(
            *(
                df.join(removed[name], "id", "left_anti")
                for name, df in tables.by_name().items()
            )
        ),
        union_all(
            ids.select(F.lit(name).alias("table_name"), "*")
            for name, ids in removed.items()
        ),
    )


def _with_descendants(removed: DataFrame, form_items: DataFrame) -> DataFrame:
    """Add all descendants of the ``removed`` items, following both ``parent_id`` and ``parent_name``.

    Each (form, name) pair is an intermediate node between the items with that name and those that
    reference it. This keeps the edge count linear in the number of items, even if many share a name.
    """

    def id_node(column: str) -> Column:
        return F.struct(
            F.lit(True).alias("is_item"),
            F.lit("").alias("form"),
            F.col(column).alias("key"),
        )

    def name_node(column: str) -> Column:
        return F.struct(
            F.lit(False).alias("is_item"), "form", F.col(column).alias("key")
        )

    pairs = [
        (id_node("parent_id"), id_node("id")),
        (id_node("id"), name_node("name")),
        (name_node("parent_name"), id_node("id")),
    ]
    edges = form_items.select(
        F.inline(
            F.array(
                *(F.struct(src.alias("node"), dst.alias("next")) for src, dst in pairs)
            )
        )
    ).filter(F.col("node.key").isNotNull() & F.col("next.key").isNotNull())
    reachable_nodes = reachable(edges, removed.select(id_node("id").alias("node")))
    ids = reachable_nodes.filter("node.is_item").selectExpr("node.key AS id")
    return ids.join(removed, "id", "left").fillna(False, ["requested"])


def get_latest_rekey_requests(key_changes: DataFrame) -> DataFrame:
    """Return the latest ``rekey`` request with a non-null new id for each entity and old id."""
    requests = key_changes.filter(
        (F.col("operation") == "rekey") & F.col("new_id").isNotNull()
    )
    return last_per_key(requests, ["entity", "old_id"], ["change_id"])


def resolve_chains(key_changes: DataFrame) -> DataFrame:
    """Resolve each old id to its final id through chained ``rekey`` requests, flagging cycles."""

    def node(column: str) -> Column:
        return F.struct("entity", F.col(column).alias("id"))

    edges = get_latest_rekey_requests(key_changes).select(
        node("old_id").alias("node"), node("new_id").alias("next")
    )
    return chain_ends(edges).selectExpr(
        "node.entity",
        "node.id AS old_id",
        "end.id AS final_id",
        "CAST(hops AS int) AS hops",
        "hops IS NULL AS circular",
    )


def _validate_rekey_requests(
    scratch: Scratch, tables: Tables, key_changes: DataFrame
) -> DataFrame:
    """Return every ``rekey`` request with its rejection ``reason``, which is null for valid requests."""
    requests = key_changes.filter(F.col("operation") == "rekey").distinct()
    referenced_ids = requests.select(
        "entity", F.explode(F.array("old_id", "new_id")).alias("id")
    ).distinct()
    all_ids = union_all(
        getattr(tables, name).select(F.lit(entity).alias("entity"), "id")
        for name, entity in ENTITIES.items()
    )
    existing_ids = scratch.keep(
        find_matching_keys(all_ids, referenced_ids, ["entity", "id"])
    )

    validated = requests.join(
        get_latest_rekey_requests(key_changes).selectExpr(
            "change_id", "true AS is_latest"
        ),
        "change_id",
        "left",
    )
    for column in ("old_id", "new_id"):
        exists_flags = existing_ids.selectExpr(
            "entity", f"id AS {column}", f"true AS {column}_stored"
        )
        validated = validated.join(exists_flags, ["entity", column], "left")
    validated = validated.withColumn(
        "reason",
        F.when(F.isnull("new_id"), "no_new_id")
        .when(F.isnull("is_latest"), "superseded")
        .when(F.isnull("old_id_stored"), "unknown_id")
        .when(F.col("new_id_stored"), "id_taken"),
    )

    target_key = ["entity", "new_id"]
    conflicts = (
        validated.filter(F.isnull("reason"))
        .groupBy(*target_key)
        .count()
        .filter("count > 1")
    )
    reason = F.coalesce(
        "reason", F.when(F.col("count").isNotNull(), "id_contested")
    ).alias("reason")
    return scratch.keep(
        look_up(validated, conflicts, target_key, "left").select(
            *key_changes.columns, reason
        )
    )


def rekey_cascading(tables: Tables, key_changes: DataFrame) -> RekeyResult:
    """Apply the ``rekey`` requests simultaneously, without chaining them, so that ids stay unique.

    ``changed_cells`` lists each updated value by the row's original id. ``refused`` holds the
    rejected requests, each with its ``reason``. Hashed ids are not recomputed.
    """
    scratch = Scratch(key_changes.sparkSession, "rekey")
    requests = _validate_rekey_requests(scratch, tables, key_changes)
    valid_requests = requests.filter(F.isnull("reason"))

    def rekey_table(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        key_tables = {"id": name} if name in ENTITIES else {}
        key_tables |= {
            fk.column: fk.parent
            for fk in FOREIGN_KEYS
            if fk.table == name and fk.parent_column == "id"
        }
        mapped, cells = df, []
        for column, key_table in key_tables.items():
            id_mapping = valid_requests.filter(F.col("entity") == ENTITIES[key_table])
            id_mapping = id_mapping.selectExpr(
                f"old_id AS {column}", f"new_id AS new_{column}"
            )
            mapped = mapped.join(id_mapping, column, "left")
            cells.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.col(column).alias("old_value"),
                    F.col(f"new_{column}").alias("new_value"),
                )
            )
        changed_cells = F.filter(
            F.array(*cells), lambda cell: cell["new_value"].isNotNull()
        )
        report = mapped.select(
            F.lit(name).alias("table_name"), "id", F.inline(changed_cells)
        )
        updated = mapped.withColumns(
            {column: F.coalesce(f"new_{column}", column) for column in key_tables}
        )
        return updated.select(*df.columns), scratch.keep(report)

    results = run_in_parallel(
        scratch.spark,
        (partial(rekey_table, *table) for table in tables.by_name().items()),
    )
    updated, reports = zip(*results)
    return RekeyResult(
        Tables(*updated),
        union_all(reports),
        requests.filter(F.col("reason").isNotNull()),
    )


def migrate_answer_keys(
    answers: DataFrame, form_items: DataFrame
) -> KeyMigrationResult:
    """Migrate answer ids to the key scheme that the sync currently uses.

    An answer stored under a legacy key may have a duplicate under the current key. Among rows that map to
    the same key, keep the one that already has it, or otherwise the one with the smallest id.
    ``changes`` lists ``(id, new_id, action)`` for the rows that are ``rekeyed`` or ``dropped``. A
    hidden answer whose item has no name keeps its id, since the name is part of the key.
    """
    scratch = Scratch(answers.sparkSession, "migrate-keys")
    is_hidden = F.col("data_type_hint").eqNullSafe("hidden")
    named = union_all(
        [
            answers.filter(is_hidden).join(
                form_items.selectExpr("id AS field", "name"), "field"
            ),
            answers.filter(~is_hidden).withColumn("name", F.col("field")),
        ]
    )
    new_id = long_key(
        answer_hash_input(F.col("form"), F.col("response"), F.col("name"))
    )
    id_mapping = scratch.keep(
        with_column_evaluated_once(named, "new_id", new_id)
        .filter("id != new_id")
        .select("id", "new_id")
    )

    candidates = id_mapping.groupBy("new_id").agg(F.min("id").alias("id"))
    conflicts = find_matching_keys(answers, candidates.selectExpr("new_id AS id")).join(
        id_mapping, "id", "left_anti"
    )
    to_rekey = candidates.join(
        conflicts.selectExpr("id AS new_id"), "new_id", "left_anti"
    )
    changes = scratch.keep(
        id_mapping.join(
            to_rekey.selectExpr("id", "'rekeyed' AS action"), "id", "left"
        ).fillna("dropped", ["action"])
    )
    retained = answers.join(changes, "id", "left").filter(
        ~F.col("action").eqNullSafe("dropped")
    )
    return KeyMigrationResult(
        retained.withColumn("id", F.coalesce("new_id", "id")).select(*answers.columns),
        changes,
    )
