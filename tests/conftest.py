"""Shared fixtures: one local Spark session and the dataset folders.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tagpulse-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tagpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    root = os.path.join(data_dir(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd dataset next to TEST_DATA_DIR")
    return root


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tagpulse-run-")
