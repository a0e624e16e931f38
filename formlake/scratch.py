"""Library-managed folders on shared storage. The library only deletes folders that it created."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from copy import copy
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formlake.operators.relational import union_all
from formlake.session import run_in_parallel


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a folder in the Spark warehouse, which is also shared."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    ).rstrip("/")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    return _get_filesystem_and_path(spark, path)[1].toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, parent = _get_filesystem_and_path(spark, path)
    return sorted(
        entry.getPath().toString()
        for entry in fs.listStatus(parent)
        if entry.isDirectory()
    )


def make_new_folder(spark: SparkSession, path: str) -> str:
    """Create a caller-owned folder and return its fully qualified path. It must not already exist."""
    fs, folder = _get_filesystem_and_path(spark, path)
    if fs.exists(folder):
        raise FileExistsError(path)
    fs.mkdirs(folder)
    return folder.toString()


class UniqueFolder:
    """A new folder ``<label>-<random>`` inside ``parent``."""

    _made: ClassVar[dict[str, UniqueFolder]] = {}

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.spark = spark
        self._files, self._folder = _get_filesystem_and_path(
            spark, f"{parent}/{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._folder)
        self.path = self._folder.toString()
        self._made[self.path] = self

    @classmethod
    def release(cls, path: str) -> None:
        """Delete the folder at ``path`` only if this application created it."""
        if path in cls._made:
            cls._made[path].remove()

    @classmethod
    def release_small_files(cls, path: str, min_bytes: int) -> None:
        """Delete Parquet files smaller than ``min_bytes`` under ``path``, if this application created the folder."""
        if folder := cls._made.get(path):
            entries = folder._files.listFiles(folder._folder, True)
            while entries.hasNext():
                entry = entries.next()
                if entry.getLen() < min_bytes and entry.getPath().getName().endswith(
                    ".parquet"
                ):
                    folder._files.delete(entry.getPath(), False)

    def parts(self) -> list[UniqueFolder]:
        """Register and return the immediate subfolders so that each can be released independently."""
        subfolders = []
        for entry in self._files.listStatus(self._folder):
            if entry.isDirectory():
                subfolder = copy(self)
                subfolder._folder = entry.getPath()
                subfolder.path = subfolder._folder.toString()
                subfolders.append(self._made.setdefault(subfolder.path, subfolder))
        return subfolders

    def remove(self) -> None:
        for path in list(self._made):
            if f"{path}/".startswith(f"{self.path}/"):
                self._made.pop(path, None)
        self._files.delete(self._folder, True)


class ReservedFolder(UniqueFolder):
    """A folder registered before the write that will create it. ``path`` must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files, self._folder = _get_filesystem_and_path(spark, path)
        if self._files.exists(self._folder):
            raise FileExistsError(path)
        self.path = self._folder.toString()
        self._made[self.path] = self


class Scratch(UniqueFolder):
    """A temporary folder under the shared root, for intermediate results that must survive executor loss.

    When used as a context manager, it is deleted on exit. Otherwise it lasts until the
    application ends, so DataFrames that read from it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, get_shared_root(spark), f"formlake-{label}")
        self._files.deleteOnExit(self._folder)
        self._passes: dict[str, UniqueFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._files.cancelDeleteOnExit(self._folder)
        self.remove()

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back.

        This computes it once, truncates its lineage and gives Spark accurate sizes for join planning.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        # Without rebalancing, every task would write a separate file to every partition.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def advance(self, state_name: str, df: DataFrame) -> DataFrame:
        """Checkpoint the next iteration of ``state_name`` and delete the previous one, which must not be read again."""
        folder = UniqueFolder(self.spark, self.path, state_name)
        df.write.parquet(f"{folder.path}/rows")
        if state_name in self._passes:
            self._passes[state_name].remove()
        self._passes[state_name] = folder
        return self.spark.read.schema(df.schema).parquet(f"{folder.path}/rows")

    def put(self, name: str, content: bytes) -> str:
        """Write a small file and return its path."""
        file_path = self._folder.suffix(f"/{name}")
        with closing(self._files.create(file_path)) as stream:
            stream.write(content)
        return file_path.toString()

    def keep_all(
        self, dfs: Mapping[str, DataFrame], *partition_by: str
    ) -> dict[str, DataFrame]:
        """Materialize several independent DataFrames in parallel with :meth:`keep`."""
        writes = (partial(self.keep, df, *partition_by) for df in dfs.values())
        return dict(zip(dfs, run_in_parallel(self.spark, writes)))

    def keep_together(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize several DataFrames in one write. Spark then estimates each at their combined size."""
        combined_df = self.keep(
            union_all(df.withColumn("_frame", F.lit(name)) for name, df in dfs.items())
        )
        return {
            name: combined_df.filter(F.col("_frame") == name).select(*df.columns)
            for name, df in dfs.items()
        }

    def move(self, source: str, target: str) -> None:
        """Rename subfolder ``source``, if it exists, to ``target``. Both are relative to this folder."""
        source_path = self._folder.suffix(f"/{source}")
        target_path = self._folder.suffix(f"/{target}")
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(source_path) and not self._files.rename(
            source_path, target_path
        ):
            raise OSError(f"Could not move {source} to {target} in {self.path}")
