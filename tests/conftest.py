"""Shared fixtures: one local Spark session and the folder of raw test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lendflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; tests that need it skip without it."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def workdir():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="lendflow-test-")
