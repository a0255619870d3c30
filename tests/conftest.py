"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys

import pytest

from deskmetrics.session import local_session

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    extra = {}
    # Tests set their own checkpoint folder only where the installation
    # names none; a cluster always provides a shared one.
    from pyspark.conf import SparkConf

    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(app_name="deskmetrics-tests", extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(spark, tmp_path) -> str:
    """A fresh folder for one test's outputs."""
    return str(tmp_path)


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small ``{name: DataFrame}`` tables as ``<folder>/<name>.parquet``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
