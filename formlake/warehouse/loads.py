"""Tables stored as a sequence of incremental loads, so the cost of a write scales with the rows it changes.

Each table is exposed as a catalog view over a Parquet backing table with one partition per load. Existing external
files can be attached as the initial load without copying them. An updated row is appended with an edit flag,
and the view filters out its earlier versions (merge-on-read) until compaction removes them.

The files have Parquet Bloom filters on ``id``, so a lookup of a few ids reads only the matching row groups.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formlake.schemas import Table
from formlake.scratch import ReservedFolder
from formlake.warehouse.tables import CatalogTables, sql_text

# Load id assigned to attached external files.
ATTACHED_LOAD_ID = 0

# Adaptive Bloom filters: each writer tries several sizes and keeps the smallest with a 1e-6 false positive rate.
_FILE_OPTIONS = {
    "parquet.enable.dictionary#id": "false",
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.000001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "12",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
    "parquet.block.row.count.limit": str(1 << 20),
}

# Above roughly this many ids, pushing them down to every file reader costs more than scanning the id column.
PROBED_IDS = 20_000

_LATEST_LOAD_PROPERTY = "formlake.newest_load"


class ViewLayout(NamedTuple):
    """The backing table and filters that define a view.

    ``hidden`` loads are not yet, or no longer, part of the table. ``trimmed`` holds (load id, size in bytes) pairs:
    that load's files below the given size have been compacted into a later load.
    """

    store: str
    attached: bool = False
    edited: bool = False
    hidden: tuple[int, ...] = ()
    trimmed: tuple[tuple[int, int], ...] = ()


class TableVersion(NamedTuple):
    """Identifies a table snapshot. While the backing table stays the same, all later changes are in later loads."""

    store: str
    load: int


class LoadPartitionedTable:
    """Reads and writes the load-partitioned table ``table.name`` in ``catalog``."""

    def __init__(self, catalog: CatalogTables, table: Table):
        self.catalog = catalog
        self.name = table.name
        self.columns = table.columns
        self._table = table

    @property
    def store(self) -> str:
        """The name of the Parquet backing table that holds the loads."""
        return self.state()[0].store

    def state(self) -> tuple[ViewLayout, int]:
        """Read the view layout and the latest load id from the view's properties."""
        details = self.catalog.details(self.name)
        properties = details.get("table_properties", {})
        layout_json = properties.get(_layout_property(details.get("view_text", "")))
        if layout_json is None:
            raise ValueError(
                f"{self.catalog.full_name(self.name)} was not defined by this version of the library"
            )
        layout = ViewLayout(**json.loads(layout_json))
        # A load is hidden before it is written. Its id stays reserved even if the write never happens.
        return layout, max(
            [
                int(properties.get(_LATEST_LOAD_PROPERTY, ATTACHED_LOAD_ID)),
                *layout.hidden,
            ]
        )

    def version(self) -> TableVersion:
        layout, latest_load = self.state()
        return TableVersion(layout.store, latest_load)

    def create(self, bucketing: str = "", attach: str | None = None) -> None:
        """Create the table if it does not exist, with the Parquet files at ``attach`` as read-only initial data."""
        if self.catalog.exists(self.name):
            return
        layout = ViewLayout(self._new_name(), attached=attach is not None)
        store = replace(
            self._table,
            name=layout.store,
            types={**self._table.types, "load_id": "bigint", "edit": "int"},
        )
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in _FILE_OPTIONS.items()
        )
        self.catalog.create_table(
            store, f"OPTIONS ({options}) PARTITIONED BY (load_id, edit) {bucketing}"
        )
        if attach:
            definition = (
                f"({self._table.ddl}) USING parquet LOCATION {sql_text(attach)}"
            )
            self.catalog.spark.sql(
                f"CREATE TABLE {self.catalog.full_name(layout.store)}_attached {definition}"
            )
        view = self.catalog.full_name(self.name)
        query = self._query(layout)
        property_sql = (
            f"'{_layout_property(query)}' = {sql_text(json.dumps(layout._asdict()))}"
        )
        self.catalog.spark.sql(
            f"CREATE VIEW {view} TBLPROPERTIES ({property_sql}) AS {query}"
        )

    def drop(self) -> None:
        """Drop the view and all of its underlying tables."""
        self.catalog.spark.sql(
            f"DROP VIEW IF EXISTS {self.catalog.full_name(self.name)}"
        )
        self.drop_side_tables(in_use=None)

    def drop_side_tables(self, in_use: ViewLayout | None) -> None:
        """Drop backing and attached tables that ``in_use`` does not reference, including those left by failed runs."""
        active_tables = (
            {in_use.store, in_use.attached and f"{in_use.store}_attached"}
            if in_use
            else ()
        )
        for name in self.catalog.names(rf"{self.name}__[0-9a-f]{{8}}(_attached)?"):
            if name not in active_tables:
                self.catalog.drop_table(name, with_files=not name.endswith("_attached"))

    def append(self, df: DataFrame, is_edit: Column | None = None) -> None:
        """Append ``df`` as a new load. Rows where ``is_edit`` is true supersede the existing row with the same id."""
        layout, latest_load = self.state()
        if is_edit is not None and not layout.edited:
            self.publish(layout._replace(edited=True))
        self.write(
            layout.store, df, range(latest_load + 1, latest_load + 2), is_edit=is_edit
        )

    def append_series(self, df: DataFrame, num_loads: int, number: Column) -> None:
        """Append ``df`` as ``num_loads`` loads in one pass. ``number`` gives each row's zero-based load offset."""
        layout, latest_load = self.state()
        numbered_df = df.withColumn("_number", number).hint("rebalance", "_number")
        self.write(
            layout.store,
            numbered_df,
            range(latest_load + 1, latest_load + 1 + num_loads),
            F.col("_number"),
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table itself.

        Readers see the old rows until the write completes, even if the application crashes.
        """
        (old_layout, latest_load), layout = self.state(), ViewLayout(self._new_name())
        self.catalog.create_like(layout.store, old_layout.store)
        try:
            self.write(layout.store, df, range(latest_load + 1, latest_load + 2))
        except BaseException:
            self.catalog.drop_table(layout.store)
            raise
        self.publish(layout)
        self.drop_side_tables(in_use=layout)

    def with_ids(self, ids: DataFrame) -> DataFrame:
        """Return the rows whose ``id`` is in ``ids``, across all loads and without false positives.

        Small id sets are pushed down to the Bloom filters. Large ones would hit most row groups, so use a semi join.
        """
        df = self.catalog.read(self.name)
        if self.version().load != ATTACHED_LOAD_ID:
            id_values = (
                ids.select("id")
                .dropna()
                .distinct()
                .limit(PROBED_IDS + 1)
                .toArrow()["id"]
                .to_pylist()
            )
            if len(id_values) <= PROBED_IDS:
                return df.filter(
                    f"id IN ({', '.join(map(sql_text, id_values))})"
                    if id_values
                    else "false"
                )
        return df.join(ids.select("id"), "id", "left_semi")

    def loaded_after(self, load_id: int) -> DataFrame:
        """Return the current rows inserted or updated after ``load_id``, without listing or reading other files."""
        return self.rows(
            self.state()[0]._replace(attached=False), f"load_id > {load_id}"
        )

    def as_of(self, load_id: int) -> DataFrame:
        """Return the snapshot as of ``load_id``. Only valid if the table has not been compacted or replaced since."""
        return self.rows(self.state()[0], f"load_id <= {load_id}")

    def rows(
        self, layout: ViewLayout, load_filter: str = "true", origin: bool = False
    ) -> DataFrame:
        """Read the matching loads through ``layout``. ``origin`` adds ``load_id``, ``edit`` and ``file_bytes``."""
        self.catalog.spark.catalog.refreshTable(self.catalog.full_name(layout.store))
        return self.catalog.spark.sql(self._query(layout, load_filter, origin))

    def write(
        self,
        store: str,
        df: DataFrame,
        load_ids: range,
        number: Column | int = 0,
        is_edit: Column | None = None,
    ) -> None:
        """Write ``df`` as new loads. ``load_ids`` are reserved first, so none is reused after a crash."""
        self.catalog.set_properties(
            self.name, {_LATEST_LOAD_PROPERTY: str(load_ids.stop - 1)}, "VIEW"
        )
        location = self.catalog.details(store)["location"]
        for load_id in load_ids:
            ReservedFolder(self.catalog.spark, f"{location}/load_id={load_id}")
        partition_cols = {
            "load_id": F.lit(load_ids.start) + number,
            "edit": F.lit(0) if is_edit is None else is_edit.cast("int"),
        }
        self.catalog.append(store, df.withColumns(partition_cols))

    def publish(self, layout: ViewLayout) -> None:
        """Atomically switch the view to ``layout``.

        The layout property is keyed by a hash of its query, so a lookup always matches the current view definition.
        """
        view = self.catalog.full_name(self.name)
        query = self._query(layout)
        old_key, new_key = map(
            _layout_property, (self.catalog.details(self.name)["view_text"], query)
        )
        self.catalog.set_properties(
            self.name, {new_key: json.dumps(layout._asdict())}, "VIEW"
        )
        self.catalog.spark.sql(f"ALTER VIEW {view} AS {query}")
        if old_key != new_key:
            self.catalog.spark.sql(
                f"ALTER VIEW {view} UNSET TBLPROPERTIES IF EXISTS ('{old_key}')"
            )

    def _query(
        self, layout: ViewLayout, load_filter: str = "true", origin: bool = False
    ) -> str:
        store = self.catalog.full_name(layout.store)
        columns = ", ".join(f"`{name}`" for name in self.columns)
        min_file_bytes = dict(layout.trimmed)

        def build_select(source: str, partition_cols: str, condition: str) -> str:
            file_size_col = ", _metadata.file_size AS file_bytes" * origin
            return f"SELECT {columns}, {partition_cols}{file_size_col} FROM {source} WHERE {condition}"

        def load_id_in(*load_ids: int) -> str:
            return f"load_id IN ({', '.join(map(str, load_ids))})"

        # A predicate on load id and file size only prunes files if it is a plain conjunction.
        conditions = [
            f"NOT {load_id_in(ATTACHED_LOAD_ID, *layout.hidden, *min_file_bytes)}"
        ]
        for size in sorted(
            {
                size
                for load_id, size in min_file_bytes.items()
                if load_id != ATTACHED_LOAD_ID
            }
        ):
            trimmed_loads = (
                load_id for load_id in min_file_bytes if min_file_bytes[load_id] == size
            )
            conditions.append(
                f"{load_id_in(*trimmed_loads)} AND _metadata.file_size >= {size}"
            )
        selects = [
            build_select(store, "load_id, edit", f"{load_filter} AND {condition}")
            for condition in conditions
        ]
        if layout.attached:
            condition = (
                f"_metadata.file_size >= {min_file_bytes[ATTACHED_LOAD_ID]}"
                if ATTACHED_LOAD_ID in min_file_bytes
                else "true"
            )
            selects.append(
                build_select(f"{store}_attached", f"{ATTACHED_LOAD_ID}L, 0", condition)
            )

        query = f"SELECT {'*' if origin else columns} FROM ({' UNION ALL '.join(selects)}) AS stored"
        if layout.edited:
            visible_filter = (
                f"{load_filter} AND NOT {load_id_in(ATTACHED_LOAD_ID, *layout.hidden)}"
            )
            edits_query = (
                f"SELECT id, load_id FROM {store} WHERE edit = 1 AND {visible_filter}"
            )
            query += f" ANTI JOIN ({edits_query}) AS edits ON edits.id = stored.id AND edits.load_id > stored.load_id"
        return query

    def _new_name(self) -> str:
        return f"{self.name}__{uuid.uuid4().hex[:8]}"


def _layout_property(query: str) -> str:
    return f"formlake.layout.{hashlib.sha256(query.encode()).hexdigest()[:16]}"


class LoadCheckpoint:
    """Records each table's latest load id to separate old and new rows without a join. Valid until compaction."""

    def __init__(self, tables: dict[str, LoadPartitionedTable]):
        self._tables = tables
        self._loads = {name: table.version().load for name, table in tables.items()}

    def before(self, name: str) -> DataFrame:
        return self._tables[name].as_of(self._loads[name])

    def added(self, name: str) -> DataFrame:
        return self._tables[name].loaded_after(self._loads[name])
