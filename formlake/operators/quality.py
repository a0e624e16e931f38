"""Data-quality checks: constraints, foreign keys, reconciliation and profiles."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import accumulate, groupby, starmap
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.functions.keys import fingerprint
from formlake.functions.values import has_non_ascii
from formlake.operators.relational import (
    find_matching_keys,
    look_up,
    matching_condition_names,
    union_all,
    with_column_evaluated_once,
)
from formlake.schemas import (
    FOREIGN_KEYS,
    QUARANTINE,
    ForeignKey,
    Table,
    Tables,
    get_form_column,
)
from formlake.scratch import Scratch
from formlake.session import is_broadcastable, create_small_dataframe

_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 100

_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class LoadMismatchError(RuntimeError):
    """Raised when the rows read back differ from the rows that were written."""


class ValidationResult(NamedTuple):
    sound: DataFrame
    findings: DataFrame


def build_row_rules(table: Table) -> dict[tuple[str, str], Column]:
    """Map each row-level ``(column, rule)`` to a condition that is true when the rule is violated."""
    return {
        **{(name, "null"): F.isnull(name) for name in table.required},
        **{
            (name, "too_long"): F.char_length(name) > max_length
            for name, max_length in table.max_length.items()
        },
        **{
            (name, "not_ascii"): has_non_ascii(F.col(name)) for name in table.ascii_only
        },
        **{(name, "negative"): F.col(name) < 0 for name in table.non_negative},
    }


def to_findings(df: DataFrame, source: str, key: str) -> DataFrame:
    """Convert rows with a ``reason`` column to the quarantine table's format."""
    content = F.struct(*(column for column in df.columns if column != "reason"))
    return df.select(
        F.lit(source).alias("source"),
        F.col(key).cast("string").alias("source_id"),
        F.lit(None).cast("int").alias("item_index"),
        "reason",
        F.to_json(content, _EXACT_JSON).alias("raw"),
    )


def from_findings(findings: DataFrame, table: Table) -> DataFrame:
    """Restore rows of ``table`` from findings. This is the inverse of :func:`to_findings`."""
    return with_column_evaluated_once(
        findings, "row", F.from_json("raw", table.ddl, _EXACT_JSON)
    ).select("row.*", "reason")


def deduplicate_findings(findings: DataFrame) -> DataFrame:
    """Deduplicate ``findings`` and assign each a deterministic ``id`` hashed from its content."""
    content_columns = QUARANTINE.columns[1:]
    return findings.select(
        F.sha2(F.to_json(F.struct(*content_columns)), 256).alias("id"), *content_columns
    ).distinct()


def validate_rows(
    staged: DataFrame, table: Table, rules: Collection[str] = ("null",)
) -> ValidationResult:
    """Split staged rows into those that pass all ``rules`` and findings for those that fail."""
    violated_rules = matching_condition_names(
        {
            f"{column}_{rule}": condition
            for (column, rule), condition in build_row_rules(table).items()
            if rule in rules
        }
    )
    rejected = staged.withColumn("reason", F.explode(violated_rules))
    return ValidationResult(
        staged.filter(F.size(violated_rules) == 0),
        to_findings(rejected, table.staged().name, "load_seq"),
    )


def find_constraint_violations(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per staged row and violated rule. Later occurrences of an id are flagged ``duplicate``."""
    violation_exprs = [
        F.when(
            condition,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for (column, rule), condition in build_row_rules(table).items()
    ]
    row_violations = staged.select(
        "load_seq", F.inline(F.array_compact(F.array(*violation_exprs)))
    )
    duplicate_ids = (
        staged.groupBy("id")
        .agg(F.min("load_seq").alias("earliest"), F.max("load_seq").alias("latest"))
        .filter("earliest < latest")
    )
    duplicates = (
        look_up(staged, duplicate_ids, ["id"])
        .filter("load_seq > earliest")
        .selectExpr("load_seq", "'id' AS column_name", "'duplicate' AS rule")
    )
    violations = union_all([row_violations, duplicates]).distinct()
    return violations.select(F.lit(table.name).alias("table_name"), "*")


def find_orphan_rows(tables: Tables) -> DataFrame:
    """Return one row for each foreign key value that has no parent row. Null foreign keys are allowed.

    Rows are joined directly to a parent table only if Spark will broadcast its keys. Otherwise only their
    distinct values are compared, so that no table is shuffled by form or field.
    """
    orphan_dfs, large_parent_fks = [], []
    for key in FOREIGN_KEYS:
        parent_keys = getattr(tables, key.parent).select(
            *key.within, F.col(key.parent_column).alias(key.column)
        )
        if is_broadcastable(parent_keys):
            orphans = (
                getattr(tables, key.table)
                .dropna(subset=key.column)
                .join(parent_keys, parent_keys.columns, "left_anti")
            )
            labels = (
                f"'{key.table}' AS table_name",
                "id",
                f"'{key.column}' AS column_name",
            )
            orphan_dfs.append(
                orphans.selectExpr(*labels, f"{key.column} AS missing_value")
            )
        else:
            large_parent_fks.append(key)
    return union_all(
        orphan_dfs + [_find_orphans_by_value(tables, large_parent_fks)]
        if large_parent_fks
        else orphan_dfs
    )


def _find_orphans_by_value(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find the missing values of each foreign key, then join the rows to them in one scan per table.

    If the sets of missing values together exceed the broadcast limit, only the largest use a shuffle join.
    A table without orphans is not scanned again.
    """

    def build_reference(key: ForeignKey, column: str) -> Column:
        scope = F.concat_ws("", *key.within)
        return F.struct(
            F.lit(FOREIGN_KEYS.index(key)).alias("key"),
            scope.alias("scope"),
            F.col(column).alias("value"),
        )

    def select_key_values(
        get_table: Callable[[ForeignKey], str], get_column: Callable[[ForeignKey], str]
    ) -> DataFrame:
        return union_all(
            getattr(tables, table).select(
                F.inline(
                    F.array(*(build_reference(key, get_column(key)) for key in keys))
                )
            )
            for table, keys in groupby(sorted(foreign_keys, key=get_table), get_table)
        ).filter(F.col("value").isNotNull())

    child_values = select_key_values(
        attrgetter("table"), attrgetter("column")
    ).withColumn("known", F.lit(False))
    parent_values = select_key_values(
        attrgetter("parent"), attrgetter("parent_column")
    ).withColumn("known", F.lit(True))
    missing = (
        child_values.union(parent_values)
        .groupBy("key", "scope", "value")
        .agg(F.max("known").alias("known"))
        .filter("NOT known")
    )
    spark = child_values.sparkSession
    missing = Scratch(spark, "orphans").keep(missing.drop("known"))
    estimated_bytes = F.sum(
        F.octet_length("scope") + F.octet_length("value") + _BYTES_PER_ENTRY
    )
    bytes_by_fk = dict(
        sorted(missing.groupBy("key").agg(estimated_bytes).collect(), key=itemgetter(1))
    )
    broadcast_indexes = [
        fk_index
        for fk_index, total in zip(bytes_by_fk, accumulate(bytes_by_fk.values()))
        if total <= _BROADCAST_BYTES
    ]
    missing_refs = missing.select("key", F.struct(*missing.columns).alias("missing"))
    # All joins against this lookup reuse a single broadcast.
    broadcast_lookup = F.broadcast(
        missing_refs.filter(F.col("key").isin(broadcast_indexes)).select("missing")
    )

    def find_table_orphans(table: str, keys: Iterable[ForeignKey]) -> DataFrame:
        df, orphan_exprs = getattr(tables, table), []
        for key in keys:
            fk_index = FOREIGN_KEYS.index(key)
            lookup = (
                broadcast_lookup
                if fk_index in broadcast_indexes
                else missing_refs.filter(F.col("key") == fk_index).select("missing")
            )
            missing_ref = F.col(f"missing_{fk_index}")
            df = df.join(
                lookup.toDF(f"missing_{fk_index}"),
                build_reference(key, key.column) == missing_ref,
                "left",
            )
            orphan_exprs.append(
                F.struct(
                    F.lit(key.column).alias("column_name"),
                    missing_ref["value"].alias("missing_value"),
                )
            )
        references = df.select(
            F.lit(table).alias("table_name"), "id", F.inline(F.array(*orphan_exprs))
        )
        return references.dropna(subset="missing_value")

    violated_fks = [
        key for fk_index, key in enumerate(FOREIGN_KEYS) if fk_index in bytes_by_fk
    ]
    empty_df = create_small_dataframe(
        spark,
        [],
        "table_name string, id string, column_name string, missing_value string",
    )
    return union_all(
        [
            empty_df,
            *starmap(find_table_orphans, groupby(violated_fks, attrgetter("table"))),
        ]
    )


def flag_unknown_references(
    df: DataFrame, unknown_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reason``, such as ``unknown_form``, to the rows that reference an unknown id.

    ``unknown_ids`` maps each foreign key column to the ``id`` values that have no parent row. These
    are usually small enough to broadcast, in which case ``df`` is not shuffled.
    """
    flagged, reason_columns = df, []
    for column in (column for column in unknown_ids if column in df.columns):
        reason_lookup = unknown_ids[column].selectExpr(
            f"id AS {column}", f"'unknown_{column}' AS unknown_{column}"
        )
        flagged = flagged.join(reason_lookup, column, "left")
        reason_columns.append(f"unknown_{column}")
    return flagged.select(
        *df.columns,
        F.coalesce(*reason_columns, F.lit(None).cast("string")).alias("reason"),
    )


def reconcile_rows(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of ``columns`` with the ``side`` it is on and its count on each side.

    The comparison is null-safe. It aggregates the union of both inputs, so duplicates cause no fan-out.
    """
    tagged = union_all(
        [
            left.select(*columns, F.lit(True).alias("_left")),
            right.select(*columns, F.lit(False).alias("_left")),
        ]
    )
    left_count = F.count_if(F.col("_left"))
    right_count = F.count_if(~F.col("_left"))
    side = (
        F.when(right_count == 0, "left_only")
        .when(left_count == 0, "right_only")
        .otherwise("both")
    )
    return tagged.groupBy(*columns).agg(
        side.alias("side"),
        left_count.alias("left_rows"),
        right_count.alias("right_rows"),
    )


def require_same_rows(
    written: DataFrame, read_back: DataFrame, columns: Sequence[str], name: str
) -> None:
    """Raise unless both inputs have the same rows, including duplicates. Only ids and fingerprints are shuffled."""
    fingerprints = (
        df.select("id", fingerprint(*columns).alias("content"))
        for df in (written, read_back)
    )
    mismatches = reconcile_rows(*fingerprints, ["id", "content"]).filter(
        "left_rows != right_rows"
    )
    if examples := mismatches.selectExpr(
        "id", "left_rows AS written", "right_rows AS read_back"
    ).take(5):
        raise LoadMismatchError(
            f"The copy of {name} differs from its source, for example in {examples}"
        )


def reconcile_tables(extracted: Tables, stored: Tables) -> DataFrame:
    """Count the ids that match, differ, are only extracted or are only stored, per table and form."""

    def compare_table(
        name: str, extracted_df: DataFrame, stored_df: DataFrame
    ) -> DataFrame:
        row = F.struct(
            F.col(get_form_column(name)).alias("form"),
            fingerprint(*stored_df.columns).alias("content"),
        )
        joined = extracted_df.select("id", row.alias("fresh")).join(
            stored_df.select("id", row.alias("kept")), "id", "full"
        )
        status = (
            F.when(F.isnull("kept"), "extract_only")
            .when(F.isnull("fresh"), "stored_only")
            .when(F.col("fresh") == F.col("kept"), "same")
            .otherwise("different")
        )
        form = F.coalesce("kept.form", "fresh.form")
        return joined.select(
            F.lit(name).alias("table_name"),
            form.alias("form"),
            status.alias("status"),
            "id",
        )

    return (
        union_all(map(compare_table, Tables._fields, extracted, stored))
        .groupBy("table_name", "form", "status")
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
    )


def find_missing_keys(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct staged rows whose id is null or not in ``stored``."""
    existing_keys = find_matching_keys(stored, staged.select("id").distinct())
    return look_up(staged.distinct(), existing_keys, ["id"], "left_anti").select(
        *staged.columns
    )


def count_type_frequencies(answers: DataFrame, form_items: DataFrame) -> DataFrame:
    """Count each answer type hint and each item type, ranked by descending frequency."""
    types = union_all(
        [
            answers.selectExpr("'answers' AS source", "data_type_hint AS type"),
            form_items.selectExpr("'form_items' AS source", "type"),
        ]
    )
    counts = (
        types.dropna().groupBy("source", "type").agg(F.count("*").alias("row_count"))
    )
    rank_window = Window.partitionBy("source").orderBy(F.desc("row_count"), "type")
    return counts.withColumn("place", F.row_number().over(rank_window))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type and non-null count of every column, using one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(column).alias("non_null"),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_table(name, df) for name, df in tables.items())
