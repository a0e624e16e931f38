"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.support import write_folder

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with a UTC offset and daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # These settings only reduce per-query overhead, since the tests run thousands of tiny queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    conf = SPARK_CONF | {"spark.sql.warehouse.dir": str(root / "warehouse")}
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder():
    return sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder():
    return sample("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), **odd_tables.generate(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")
