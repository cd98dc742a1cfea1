"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from laneledger.runtime import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        # Lets a restarted streaming query reuse the generated code from the previous run.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("laneledger tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return a directory of tables with seven weeks of realistic data."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, hot keys and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=900)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
