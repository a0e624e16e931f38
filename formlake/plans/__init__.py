"""Predefined jobs over a folder of Parquet tables.

Every job is a function of ``(spark, folder)`` that returns a DataFrame. The folder is never modified:
jobs that load or rewrite tables run in a trial warehouse under ``spark.checkpoint.dir`` and return
the results, which provides a dry run of a load before it is applied to the real warehouse.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "syncs",
    "extraction",
    "scores",
    "visits",
    "answers",
    "maintenance",
    "audits",
    "streams",
    "predictions",
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs (the public functions defined in ``MODULES``), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
