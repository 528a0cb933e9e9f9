"""Render random matches as page text, parse the pages back, get the matches.

The matches, names and prices are made up by the test. Names are letters and
spaces only, so no name can be mistaken for a clock, a price or a marker.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from oddsframe import schemas
from oddsframe.plans import egb, rivalry

UTC = dt.timezone.utc
CAPTURED = dt.datetime(2019, 12, 30, 18, 5, 41, tzinfo=UTC)

names = st.text("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz ", min_size=1,
                max_size=14).filter(lambda s: s.strip() == s and s not in ("VS", "Today",
                                                                          "Tomorrow", "Live"))
prices = st.integers(101, 2500).map(lambda c: f"{c // 100}.{c % 100:02d}")
egb_match = st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(0, 23),
                      st.integers(0, 59), names, names, prices, names, prices)
rivalry_match = st.tuples(st.sampled_from(["Today", "Tomorrow", None]), st.integers(0, 23),
                          st.integers(0, 59), names, names, prices, prices, names)


def _frame(spark, feed, pages):
    rows = [(i, feed, "https://example.test/", CAPTURED, None, text)
            for i, text in enumerate(pages)]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def _egb_time(day, month, hour, minute):
    if (month, day) == (2, 29):
        return -1
    try:
        return int(dt.datetime(CAPTURED.year, month, day, hour, minute, tzinfo=UTC).timestamp())
    except ValueError:
        return -1


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(egb_match, min_size=1, max_size=8), min_size=1, max_size=4))
def test_egb_pages_round_trip(spark, pages):
    texts, want = [], Counter()
    for sid, matches in enumerate(pages):
        lines = [f"header {i}" for i in range(6)]
        for d, m, hh, mi, tour, t1, p1, t2, p2 in matches:
            lines += [f"{d:02d}.{m:02d}", f"{hh}:{mi:02d}", tour, t1, p1, t2, p2]
        texts.append("\n".join(lines))
        # The last record of a page is never emitted.
        for d, m, hh, mi, tour, t1, p1, t2, p2 in matches[:-1]:
            want[(sid, t1, t2, float(p1), float(p2), -1.0, "winner",
                  int(CAPTURED.timestamp()), _egb_time(d, m, hh, mi), tour, "egb")] += 1
    got = Counter(tuple(r) for r in egb.egb_odds(_frame(spark, "egb", texts)).collect())
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(rivalry_match, min_size=1, max_size=8), min_size=1, max_size=4))
def test_rivalry_pages_round_trip(spark, pages):
    texts, want = [], Counter()
    today = CAPTURED.date()
    for sid, matches in enumerate(pages):
        lines = ["menu", "Counter Strike Betting - Bet on Counter Strike Matches"]
        day = None
        for label, hh, mi, tour, t1, p1, p2, t2 in matches:
            if label is not None:
                lines.append(label)
                day = today + dt.timedelta(days=1 if label == "Tomorrow" else 0)
            lines += [f"{hh}:{mi:02d} UTC", tour, "BO3", t1, p1, "VS", p2, t2]
            if day is not None:
                start = dt.datetime(day.year, day.month, day.day, hh, mi, CAPTURED.second,
                                    tzinfo=UTC)
                want[(sid, t1, t2, float(p1), float(p2), -1.0, "winner",
                      int(CAPTURED.timestamp()), int(start.timestamp()), tour, "rivalry")] += 1
        lines += ["CONNECT WITH US:", "footer"]
        texts.append("\n".join(lines))
    got = Counter(tuple(r) for r in
                  rivalry.rivalry_odds(_frame(spark, "rivalry", texts)).collect())
    assert got == want
