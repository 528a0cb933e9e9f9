"""Sinks and incremental ingestion over the smallest sample tables.

The odds history must keep every row of every batch, a replayed batch must
leave it unchanged, and the streams must give what the batch jobs give over
the same captures, also when the captures arrive in two parts with a restart
in between.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddsframe.operators import results as R
from oddsframe.plans import results as P
from oddsframe.session import fresh_dir
from oddsframe.sources.tables import Tables


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def arrivals(spark, tables):
    """The captures as files in a folder, written in two parts by arrival order.

    Returns a glob that matches the parts and a function that writes a part.
    """
    snaps = tables.snapshots()
    cut = snaps.select(F.percentile_approx("snapshot_id", 0.5)).first()[0]
    folder = fresh_dir(spark, "arrivals")

    def write(part: int) -> None:
        rows = snaps.where(F.col("snapshot_id") <= cut) if part == 1 \
            else snaps.where(F.col("snapshot_id") > cut)
        rows.coalesce(1).write.parquet(f"{folder}/part-{part}")
    return f"{folder}/part-*", write


def test_results_store_survives_a_killed_write(spark, tables, tmp_path):
    store = P.ResultsStore(spark, str(tmp_path / "store"))
    store.write(R.with_order(tables.results_store()))
    (tmp_path / "store" / "v=000002" / "_temporary").mkdir(parents=True)
    version = store.write(store.read())
    assert version == 3 and store.read().count() == tables.results_store().count()


@pytest.fixture(scope="module")
def late_arrivals(spark, data_dir):
    """Sample tables, and their captures as a stream whose older half arrives last."""
    tables = Tables(spark, os.path.join(data_dir, "sf0.01"))
    snaps = tables.snapshots()
    middle = snaps.select(F.percentile_approx(F.unix_micros("captured_at"), 0.5)).first()[0]
    folder = fresh_dir(spark, "late-arrivals")
    late = F.unix_micros("captured_at") <= middle

    def run(stream) -> None:
        for number, rows in enumerate((snaps.where(~late), snaps.where(late))):
            if not os.path.exists(f"{folder.removeprefix('file:')}/part-{number}"):
                rows.coalesce(1).write.parquet(f"{folder}/part-{number}")
            stream(f"{folder}/part-[0-{number}]")

    return tables, run
