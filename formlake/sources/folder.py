"""A read-only folder that holds one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from formlake import schemas
from formlake.operators.cursors import Cursors, read_cursors
from formlake.schemas import Replies, Tables
from formlake.scratch import qualify_path
from formlake.session import TEXT_SCAN_DEFAULTS, apply_defaults

FOLDER_TABLES = {
    table.name: table
    for table in (
        *schemas.DATA_TABLES,
        schemas.RESPONSES.staged(),
        schemas.ANSWERS.staged(),
        schemas.FORM_LIST_PAGES,
        schemas.FORM_DEFINITIONS,
        schemas.RESPONSE_PAGES,
        schemas.TRACKED_FIELDS,
        schemas.KEY_CHANGES,
    )
} | {"sync_log": schemas.SYNCLOG}


class TableFolder:
    """Reads the tables in a folder using their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        apply_defaults(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        if name in Replies._fields:
            apply_defaults(self.spark, TEXT_SCAN_DEFAULTS)
        return self.spark.read.schema(FOLDER_TABLES[name].ddl).parquet(
            f"{self.path}/{name}.parquet"
        )

    def paths(self, *names: str) -> dict[str, str]:
        """Return fully qualified paths for the named tables, defaulting to the four data tables."""
        return {
            name: qualify_path(self.spark, f"{self.path}/{name}.parquet")
            for name in names or Tables._fields
        }

    def tables(self) -> Tables:
        return Tables(*map(self.read, Tables._fields))

    def cursors(
        self,
        per_form: bool = False,
        look_back: timedelta = timedelta(),
        remember: bool = False,
    ) -> Cursors:
        """Compute sync cursors by scanning responses. ``remember`` is ignored, as a folder can't persist them."""
        return read_cursors(self.read("responses"), per_form, look_back)

    def replies(self, cursors: Cursors | None = None) -> Replies:
        """Return all recorded API replies. ``cursors`` is ignored, as the timestamps are inside the payloads."""
        return Replies(*map(self.read, Replies._fields))
