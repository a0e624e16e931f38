"""Test helpers for writing small tables, querying them with SQL and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from formlake.session import create_small_dataframe
from formlake.sources.folder import FOLDER_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def ts(text):
    return datetime.fromisoformat(text)


@contextmanager
def spark_settings(spark, settings):
    """Temporarily apply Spark ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parquet_file_sizes(location):
    """Recursively map each Parquet file under ``location`` to its size in bytes."""
    return {
        file: file.stat().st_size
        for file in Path(urlsplit(str(location)).path).rglob("*.parquet")
    }


def write_folder(path, **tables):
    """Write lists of dicts as a table folder. Omitted tables are written empty and missing values as null."""
    for name, table in FOLDER_TABLES.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in table.types.items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            Path(path, f"{name}.parquet"),
        )
    return str(path)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def make_df(spark, table, rows):
    """Create a DataFrame from dicts using the schema of ``table``, filling missing values with null."""
    return create_small_dataframe(
        spark,
        [[row.get(column) for column in table.columns] for row in rows],
        table.ddl,
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in FOLDER_TABLES:
            connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows and columns match, ignoring row order and comparing floats with a tolerance."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    expected = list(expected)

    def sort_key(row):
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        assert all(
            map(values_match, row.values(), expected_row.values())
        ), f"\n{row}\ninstead of\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
