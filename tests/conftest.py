"""Shared Spark session for the test suite (local mode, UI off)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logloom-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("logloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="logloom-run-")


@pytest.fixture(scope="session")
def sf001_log(spark):
    from logloom.sources.tables import read_access_log
    from tests.oracle import sf_dir

    return read_access_log(spark, sf_dir("0.001"))
