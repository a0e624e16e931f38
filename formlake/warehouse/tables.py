"""Parquet tables that share a database and a name prefix in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from formlake.operators.relational import anti_join_stored
from formlake.schemas import Table
from formlake.scratch import UniqueFolder, list_subfolders
from formlake.session import apply_defaults, run_in_parallel


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support parameters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Escape "${" because Spark applies variable substitution even inside string literals.
    return "'" + escaped.replace("${", "\\u0024{") + "'"


class CatalogTables:
    """Reads and writes the tables ``<database>.<prefix><name>``. Assumes a single writer at a time.

    Tables persist across applications if the session has a metastore. They are external tables, each
    in its own folder, so dropping or replacing one never deletes files from an earlier
    run. Use :meth:`unused_folders` to list the orphaned folders.
    """

    def __init__(self, spark: SparkSession, database: str, prefix: str = ""):
        if not re.fullmatch(r"\w+", database, re.ASCII) or not re.fullmatch(
            r"\w*", prefix, re.ASCII
        ):
            raise ValueError(
                "A database or prefix may hold only letters, digits and underscores"
            )
        apply_defaults(spark)
        self.spark = spark
        self.database = database
        self.prefix = prefix

    @cached_property
    def location(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)

    def full_name(self, name: str) -> str:
        return f"{self.database}.{self.prefix}{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def details(self, name: str, partition_clause: str = "") -> dict[str, Any]:
        """Return the catalog metadata for a table or partition, such as ``location`` and ``columns``."""
        return self._describe(f"{self.full_name(name)} {partition_clause}")

    def names(self, pattern: str) -> list[str]:
        """List the tables and views whose unprefixed name matches the regular expression ``pattern``."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        name_regex = re.compile(f"(?i:{self.prefix})({pattern})")
        return [
            match[1]
            for row in tables
            if not row.isTemporary and (match := name_regex.fullmatch(row.tableName))
        ]

    def partitions(self, name: str) -> list[str]:
        return [
            partition
            for (partition,) in self.spark.sql(
                f"SHOW PARTITIONS {self.full_name(name)}"
            ).collect()
        ]

    def properties(self, name: str) -> dict[str, str]:
        return self.details(name).get("table_properties", {})

    def set_properties(
        self, name: str, properties: Mapping[str, str], object_type: str = "TABLE"
    ) -> None:
        assignments = ", ".join(
            f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER {object_type} {self.full_name(name)} SET TBLPROPERTIES ({assignments})"
        )

    def create_database(self, location: str | None = None) -> None:
        location_clause = "" if location is None else f"LOCATION {sql_text(location)}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {location_clause}"
        )

    def create_table(self, table: Table, layout_clause: str = "") -> None:
        """Create a table if it does not exist. ``layout_clause`` specifies its partitioning or bucketing."""
        if not self.exists(table.name):
            with self._new_folder(table.name) as location:
                definition = f"({table.ddl}) USING parquet {layout_clause} LOCATION {sql_text(location)}"
                self.spark.sql(
                    f"CREATE TABLE {self.full_name(table.name)} {definition}"
                )

    def create_like(self, name: str, source_name: str) -> None:
        """Create an empty table with the same schema and layout as ``source_name``."""
        with self._new_folder(name) as location:
            definition = (
                f"LIKE {self.full_name(source_name)} LOCATION {sql_text(location)}"
            )
            self.spark.sql(f"CREATE TABLE {self.full_name(name)} {definition}")

    def drop_table(self, name: str, with_files: bool = True) -> None:
        """Drop a table. With ``with_files``, also delete its folder, but only if this application created it."""
        if self.exists(name):
            location = self.details(name)["location"]
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")
            if with_files:
                UniqueFolder.release(location)

    def drop_partitions(self, name: str, partitions: Sequence[str]) -> None:
        """Drop ``partitions``, given as specs such as ``"part = 3"``, if they exist. Their files are not deleted."""
        if partitions:
            partition_clauses = ", ".join(
                f"PARTITION ({partition})" for partition in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} DROP IF EXISTS {partition_clauses}"
            )

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name."""
        details = self.details(name)
        df = df.select(*(column["name"] for column in details["columns"]))
        if "num_buckets" in details:
            # Repartition by bucket, or every task would write a separate file into every bucket.
            df = df.repartition(details["num_buckets"], *details["bucket_columns"])
        df.write.insertInto(self.full_name(name))

    def load(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to several tables in parallel, without validation."""
        run_in_parallel(
            self.spark, (partial(self.append, *item) for item in dfs_by_table.items())
        )

    def insert_new(
        self, name: str, df: DataFrame, keys: Sequence[str] = ("id",)
    ) -> None:
        """Idempotently insert the rows of ``df``, one per key, whose key is not already in the table."""
        self.append(name, anti_join_stored(df, self.read(name), keys))

    def replace(self, name: str, df: DataFrame) -> None:
        """Atomically overwrite a table with ``df``, which may be derived from the table itself.

        The table must not be partitioned or bucketed. The data is written to a new folder, and the table location is
        then switched to it. Readers see the old rows until the switch, even if the application crashes.
        """
        self.create_table(Table(name, dict(df.dtypes)))
        table = self.full_name(name)
        old_location = self.details(name)["location"]
        with self._new_folder(name) as new_location:
            target_df = self.spark.table(table)
            df.select(*target_df.columns).to(target_df.schema).write.mode(
                "append"
            ).parquet(new_location)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_text(new_location)}")
        UniqueFolder.release(old_location)

    def replace_partitions(
        self, name: str, partition_col: str, values: Sequence[int], df: DataFrame
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others whose ``partition_col`` is in ``values``.

        This is a dynamic partition overwrite that deletes nothing up front. The data is written to a new folder, and
        each partition's location is then switched atomically. All other partitions are untouched.
        """
        table = self.full_name(name)
        existing_specs = set(self.partitions(name))
        folder = UniqueFolder(self.spark, self.details(name)["location"], "partitions")
        df.write.partitionBy(partition_col).mode("append").parquet(folder.path)
        new_locations = {
            subfolder.path.rpartition("/")[2]: subfolder.path
            for subfolder in folder.parts()
        }
        if add_clauses := [
            f"PARTITION ({spec}) LOCATION {sql_text(new_locations[spec])}"
            for spec in new_locations.keys() - existing_specs
        ]:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
        for spec in sorted(
            existing_specs
            & {*new_locations, *(f"{partition_col}={value}" for value in values)}
        ):
            old_location = self.details(name, f"PARTITION ({spec})")["location"]
            if spec in new_locations:
                self.spark.sql(
                    f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {sql_text(new_locations[spec])}"
                )
            else:
                self.drop_partitions(name, [spec])
            UniqueFolder.release(old_location)

    def unused_files(self, name: str) -> list[str]:
        """List the orphaned files under a partitioned table's location that no longer belong to any partition."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return sorted(
            set(reader.load(self.details(name)["location"]).inputFiles())
            - set(self.read(name).inputFiles())
        )

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by replaced tables and failed runs, so their owner can delete them."""
        tables = (
            self.spark.sql(f"SHOW TABLES IN {self.database}")
            .filter("NOT isTemporary")
            .collect()
        )
        active_locations = {
            self._describe(f"{self.database}.`{row.tableName}`").get("location")
            for row in tables
        }
        folder_regex = re.compile(rf".*/{self.prefix}\w+-[0-9a-f]{{32}}")
        return sorted(
            set(
                filter(
                    folder_regex.fullmatch, list_subfolders(self.spark, self.location)
                )
            )
            - active_locations
        )

    def _describe(self, target: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {target} AS JSON").collect()[0][0]
        )

    @contextmanager
    def _new_folder(self, name: str) -> Iterator[str]:
        """Yield the path of a new table folder, and remove the folder if the block raises."""
        folder = UniqueFolder(self.spark, self.location, self.prefix + name)
        try:
            yield folder.path
        except BaseException:
            folder.remove()
            raise
