"""Properties every job keeps: its rows do not depend on how the input is split.

Pages are parsed inside their rows and results are merged by key, so
reshuffling the captures and the recorded elements over any number of
partitions must give the same bag of rows.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddsframe.plans import feeds, ggbet
from oddsframe.plans import results as P
from oddsframe.sources.tables import Tables


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


JOBS = {
    "odds": lambda snaps, els: feeds.odds_history(snaps),
    "rejects": lambda snaps, els: feeds.odds_rejects(snaps),
    "side_markets": lambda snaps, els: ggbet.side_markets(snaps),
    "results": lambda snaps, els: P.match_results(els, snaps),
    "results_from_html": lambda snaps, els: P.match_results_from_html(snaps),
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_rows_do_not_depend_on_partitioning(spark, data_dir, job):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    snaps, els = t.snapshots(), t.elements()
    as_read = _bag(JOBS[job](snaps, els))
    shuffled = _bag(JOBS[job](snaps.repartition(7, F.rand(seed=3)),
                              els.repartition(5, F.rand(seed=5))))
    one = _bag(JOBS[job](snaps.coalesce(1), els.coalesce(1)))
    assert as_read == shuffled == one
