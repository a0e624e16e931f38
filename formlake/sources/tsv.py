"""TSV exports that preserve every character on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.schemas import Table

ROWS_PER_FILE = 3000

# Quotes are escaped by doubling, so a backslash is an ordinary character. charToEscapeQuoteEscaping
# must also be set: it defaults to U+0000, which would then be dropped from the data.
_FORMAT = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_tsv(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write TSV files to a folder that must not already exist. Nulls and empty strings both become empty fields."""
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    rows.withColumns(empty_to_null).write.options(
        **_FORMAT, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_tsv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read files written by :func:`write_tsv`. Malformed records raise an error instead of becoming nulls."""
    return (
        spark.read.schema(table.ddl)
        .options(**_FORMAT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
