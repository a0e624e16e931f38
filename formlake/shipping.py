"""Make the library importable by Python workers on clusters where it isn't installed."""

from __future__ import annotations

import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from formlake.scratch import Scratch
from formlake.session import is_local

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the source files to all current and future executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    if is_local(spark):
        # Local workers share the driver's filesystem, so extending PYTHONPATH is enough.
        python_path = sc.environment.get("PYTHONPATH")
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [python_path, str(package_dir.parent)])
        )
    elif package_dir.is_dir():
        # If it isn't a directory, the package came from an archive that Spark has already distributed.
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        sc.addPyFile(
            Scratch(spark, "library").put("formlake-sources.zip", zip_buffer.getvalue())
        )
    _shipped_app_ids.add(sc.applicationId)
