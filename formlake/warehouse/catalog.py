"""The warehouse catalog: four data tables, their views, and the options, sync log and quarantine tables."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake import __version__
from formlake.functions.times import utc_now
from formlake.operators.cursors import Cursors
from formlake.operators.quality import deduplicate_findings
from formlake.operators.relational import union_all
from formlake.schemas import (
    COMPACTIONS,
    DATA_TABLES,
    OPTIONS,
    QUARANTINE,
    SYNCLOG,
    Tables,
)
from formlake.scratch import Scratch
from formlake.session import run_in_parallel, create_small_dataframe
from formlake.warehouse.compaction import (
    TARGET_BYTES,
    CompactionResult,
    compact_table,
    list_files,
)
from formlake.warehouse.high_water import get_stored_cursors
from formlake.warehouse.loads import LoadCheckpoint, LoadPartitionedTable
from formlake.warehouse.tables import CatalogTables
from formlake.warehouse.views import VIEWS

LAST_LANDING = "last_landing"
INITIAL_OPTION = (
    1,
    LAST_LANDING,
    None,
    "Newest landing, in UTC, of the last batch that had one",
)

STORED_TABLES = (*DATA_TABLES, OPTIONS, SYNCLOG)

_RESPONSE_ID_COLUMNS = {"responses": "id", "answers": "response"}


class Warehouse(CatalogTables):
    """A warehouse in ``database`` whose table names start with ``prefix``. Data tables are partitioned by load."""

    def __init__(self, spark: SparkSession, database: str, prefix: str = ""):
        super().__init__(spark, database, prefix)
        self.data = {
            table.name: LoadPartitionedTable(self, table) for table in DATA_TABLES
        }

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        seed_data: Mapping[str, DataFrame] | None = None,
        attach: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Create a temporary warehouse in scratch space from a copy of ``seed_data``, without the report views.

        Data tables can instead start from the files at the paths in ``attach``, which are neither copied nor modified.
        """
        name = f"trial_{uuid.uuid4().hex[:12]}"
        warehouse = cls(spark, f"formlake_{name}", f"{name}_")
        warehouse._create_missing(Scratch(spark, "warehouse").path, attach=attach)
        warehouse.load({"options": warehouse._initial_options(), **(seed_data or {})})
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._unregister_trial)
        return warehouse

    def create(
        self,
        location: str | None = None,
        buckets: int | None = None,
        attach: Mapping[str, str] | None = None,
    ) -> None:
        """Initialize the warehouse, recreating the data and options tables but preserving the sync log.

        The data tables start empty, or from the Parquet data at their path in ``attach``. If ``buckets`` is set,
        responses and answers are bucketed by response id into that many buckets, so that reports can join
        them without a shuffle.
        """
        for table in (*DATA_TABLES, OPTIONS):
            self.drop_table(table.name)
        self._create_missing(location, buckets, attach)
        self.append("options", self._initial_options())
        self.define_views()

    def tables(self) -> Tables:
        return Tables(*map(self.read, Tables._fields))

    def define_views(self, names: Sequence[str] = tuple(VIEWS)) -> None:
        """Create or replace the report views in the warehouse database."""
        tables = {name: self.full_name(name) for name in self.data}
        for name in names:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {VIEWS[name].format(**tables)}"
            )

    def view(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def bookmark(self, *names: str) -> LoadCheckpoint:
        """Record the current version of the given data tables, so later loads can be read incrementally."""
        return LoadCheckpoint({name: self.data[name] for name in names})

    def append(self, name: str, df: DataFrame) -> None:
        if name in self.data:
            self.data[name].append(df)
        else:
            super().append(name, df)

    def append_and_count(self, name: str, df: DataFrame) -> int:
        """Append to a data table and return the row count, read from the new load to avoid recomputing ``df``."""
        checkpoint = self.bookmark(name)
        self.append(name, df)
        return checkpoint.added(name).count()

    def replace(self, name: str, df: DataFrame) -> None:
        if name in self.data:
            self.data[name].replace(df)
        else:
            super().replace(name, df)

    def drop_table(self, name: str, with_files: bool = True) -> None:
        if (
            name in self.data
            and self.exists(name)
            and self.details(name)["type"] == "VIEW"
        ):
            self.data[name].drop()
        else:
            super().drop_table(name, with_files)

    def replace_tables(
        self, tables: Tables, names: Sequence[str] = Tables._fields
    ) -> None:
        """Overwrite the data tables listed in ``names``, child tables first.

        If a cascading change is interrupted, the parent rows that triggered it still exist, so a
        rerun completes it.
        """
        for name, df in reversed(tables.by_name().items()):
            if name in names:
                self.replace(name, df)

    def with_ids(self, name: str, ids: DataFrame) -> DataFrame:
        """Return the rows of a data table whose ``id`` is in ``ids``. Small lookups avoid a full scan."""
        return self.data[name].with_ids(ids)

    def cursors(
        self,
        per_form: bool = False,
        lookback: timedelta = timedelta(),
        update_cache: bool = True,
    ) -> Cursors:
        """Return the cursors for the next sync, reading only the loads added since they were last cached."""
        return get_stored_cursors(
            self.data["responses"], per_form, lookback, update_cache
        )

    def compact(
        self,
        target_bytes: int = TARGET_BYTES,
        fold_edits: bool = False,
        names: Sequence[str] = Tables._fields,
        adopt: bool = False,
    ) -> list[CompactionResult]:
        """Compact small files in the data tables, and log the before and after file counts to ``compactions``."""
        tasks = (
            partial(compact_table, self.data[name], target_bytes, fold_edits, adopt)
            for name in names
        )
        results = run_in_parallel(self.spark, tasks)
        self.create_table(COMPACTIONS)
        now = utc_now()
        entries = create_small_dataframe(
            self.spark, [(now, *result) for result in results], COMPACTIONS.ddl
        )
        self.append(COMPACTIONS.name, entries.coalesce(1))
        return results

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` of each file written by an earlier application and since superseded by compaction."""
        files = union_all(
            list_files(table, table.state()[0]._replace(attached=False))
            for table in self.data.values()
        )
        return files.filter("NOT shown").select("path")

    def quarantine(self, findings: DataFrame) -> None:
        """Quarantine ``(source, source_id, item_index, reason, raw)`` findings for inspection, skipping duplicates."""
        self.create_table(QUARANTINE)
        self.append(
            "quarantine",
            deduplicate_findings(findings).join(
                self.read("quarantine"), "id", "left_anti"
            ),
        )

    def options(self) -> dict[str, str | None]:
        return {row.name: row.value for row in self.read("options").collect()}

    def set_options(self, values: Mapping[str, str]) -> None:
        """Upsert options. The table holds only a few settings, so it is fully overwritten."""
        existing_rows = self.read("options").collect()
        rows = [
            (key, name, values.get(name, value), comment)
            for key, name, value, comment in existing_rows
        ]
        next_key = max((row.id for row in existing_rows), default=0) + 1
        new_names = sorted(values.keys() - {row.name for row in existing_rows})
        rows += [
            (key, name, values[name], None)
            for key, name in enumerate(new_names, next_key)
        ]
        if rows != existing_rows:
            self.replace(
                "options",
                create_small_dataframe(self.spark, rows, OPTIONS.ddl).coalesce(1),
            )

    def log_run(
        self,
        row_counts: Mapping[str, int],
        newest_landed: datetime | None,
        options: Mapping[str, str] | None = None,
        previous_id: int | None = None,
    ) -> int:
        """Save ``options`` and the run's latest landing time, if any, then log the run and return its id.

        Callers that logged the previous run can pass ``previous_id`` to avoid reading the log.
        """
        options = dict(options or {})
        if newest_landed is not None:
            options[LAST_LANDING] = str(newest_landed)
        if options:
            self.set_options(options)
        log_id = (
            previous_id or self.read("synclog").agg(F.max("id")).first()[0] or 0
        ) + 1
        entry = (
            log_id,
            utc_now(),
            __version__,
            *(row_counts.get(name, 0) for name in Tables._fields),
        )
        self.append("synclog", create_small_dataframe(self.spark, [entry], SYNCLOG.ddl))
        return log_id

    def _create_missing(
        self,
        location: str | None,
        buckets: int | None = None,
        attach: Mapping[str, str] | None = None,
    ) -> None:
        self.create_database(location)
        for table in (OPTIONS, SYNCLOG):
            self.create_table(table)
        for name, table in self.data.items():
            bucket_column = _RESPONSE_ID_COLUMNS.get(name)
            bucketing = (
                f"CLUSTERED BY ({bucket_column}) INTO {buckets} BUCKETS"
                if buckets and bucket_column
                else ""
            )
            table.create(bucketing=bucketing, attach=(attach or {}).get(name))

    def _initial_options(self) -> DataFrame:
        return create_small_dataframe(self.spark, [INITIAL_OPTION], OPTIONS.ddl)

    def _unregister_trial(self) -> None:
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")
