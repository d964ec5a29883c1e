"""Shared fixtures: a local SparkSession and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from latecast.session import SESSION_SETTINGS, SMALL_TABLE_SETTING
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SESSION_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_is_small(spark):
    """Force the jobs to use their large-table code paths."""
    settings = {
        SMALL_TABLE_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the provided dataset with 2,000 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the provided dataset with 20,000 trips, enough for the models to learn the signal."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small synthetic dataset with many ties, duplicates and edge-case values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(data_dir)
    return str(data_dir)
