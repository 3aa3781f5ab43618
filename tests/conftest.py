"""Shared fixtures: one local Spark session and the golden CRM dataset."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import golden


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="temporada-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("temporada-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(spark):
    return golden.tables(spark)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="temporada-run-")
