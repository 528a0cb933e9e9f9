"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from oddsframe import schemas

CAPTURED = dt.datetime(2019, 8, 14, 12, 0, 37, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("oddsframe-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="oddsframe-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def snapshot(spark):
    """Build a snapshots DataFrame from (snapshot_id, feed, text, html) tuples."""
    def make(rows, captured=CAPTURED, url="https://example.test/page"):
        data = [(sid, feed, url, captured, html, text) for sid, feed, text, html in rows]
        return spark.createDataFrame(data, schemas.SNAPSHOTS)
    return make
