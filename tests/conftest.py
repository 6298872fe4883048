"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder (holding sf0.001, sf0.01 and sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The sf0.01 tables, large enough to hit the odd rows, small enough to be quick."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[*]")
               .appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="tessera-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
