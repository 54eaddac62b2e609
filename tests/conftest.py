"""Shared fixtures: a local Spark session."""

from __future__ import annotations

import os
import tempfile
import time

# Collected Spark timestamps are naive local times; pin the process to UTC so they read as UTC.
os.environ["TZ"] = "UTC"
time.tzset()

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="adtally-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("adtally-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
