"""Results: page dates, content keys, last-write-wins and the merge.

The result items and headings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from oddsframe import schemas
from oddsframe.operators import results as R
from oddsframe.plans import results as P
from oddsframe.session import fresh_dir

UTC = dt.timezone.utc
PAGE_1 = {"standard-headline": ["Featured results", "", "Results for August 14th 2019",
                                "Results for August 13th 2019"],
          "result": ["Alpha\n2 - 1\nBravo\nSpring Cup\nbo3", "",
                     "Charlie\n14 - 16\nDelta\nOpen League\nbo1"]}
PAGE_2 = {"standard-headline": ["Results for August 2nd 2019", "Results for August 1st 2019"],
          "result": ["Alpha\n2 - 1\nBravo\nSpring Cup\nbo3"]}
ALPHA = "c7a2d3a82e97a7061a7f2d0d4ee0cd3d"
CHARLIE = "7dfb9e36792e45309b4cf7ccb9192815"


@pytest.fixture
def two_pages(spark):
    snaps = spark.createDataFrame([
        (1, "hltv_results", "https://r.test/results?offset=100",
         dt.datetime(2019, 8, 14, 12, 0, 37, tzinfo=UTC), None, None),
        (2, "hltv_results", "https://r.test/results?offset=19300",
         dt.datetime(2019, 8, 15, 12, 0, 37, tzinfo=UTC), None, None)], schemas.SNAPSHOTS)
    rows = []
    for sid, pg in ((1, PAGE_1), (2, PAGE_2)):
        for sel, texts in pg.items():
            rows += [(sid, sel, i, "div", None, sel, t) for i, t in enumerate(texts)]
    # a delivered-twice copy and a malformed item
    rows.append((1, "result", 0, "div", None, "result", PAGE_1["result"][0]))
    rows.append((2, "result", 1, "div", None, "result", "Golf\n2 - x\nHotel\nCup\nbo1"))
    return snaps, spark.createDataFrame(rows, schemas.ELEMENTS)


def test_page_dates(two_pages):
    _, els = two_pages
    got = {r.snapshot_id: (r.page_time, r.n_headings)
           for r in R.mean_heading_date(els).collect()}
    assert got == {1: (1565697600, 2), 2: (1564660800, 2)}


def test_last_write_wins(two_pages):
    snaps, els = two_pages
    got = {r.hash_id: r for r in P.match_results(els, snaps).collect()}
    assert set(got) == {ALPHA, CHARLIE}
    assert got[ALPHA].match_time == 1564660800  # the later capture, though an earlier date
    assert got[CHARLIE].match_time == 1565697600
    assert (got[CHARLIE].team_1_score, got[CHARLIE].team_2_score) == (14, 16)


def test_malformed_item_and_undated_page_are_rejected(spark, two_pages):
    snaps, els = two_pages
    extra = spark.createDataFrame(
        [(3, "result", 0, "div", None, "result", "A\n1 - 0\nB\nCup\nbo1")], schemas.ELEMENTS)
    reasons = sorted(r.reason for r in R.result_rejects(els.unionByName(extra), snaps).collect())
    assert reasons == ["result item is not five lines with an a - b score",
                       "results page without a usable date heading"]


def test_merge_keeps_stored_fields_and_is_idempotent(spark, two_pages):
    snaps, els = two_pages
    stored = spark.createDataFrame(
        [(ALPHA, "alpha", "bravo", 0, 0, "old", "bo1", 5),
         ("f" * 32, "Old", "Match", 1, 0, "Cup", "bo1", 7)], schemas.RESULTS)
    updates = P.match_results(els, snaps, with_order=True)
    once = R.upsert_results(stored, updates)
    got = {r.hash_id: r for r in once.collect()}
    assert got[ALPHA].team_1 == "alpha" and got[ALPHA].match_time == 1564660800
    assert got["f" * 32].match_time == 7
    assert got[CHARLIE].team_1 == "Charlie"
    twice = R.upsert_results(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_older_update_cannot_undo_newer_value(spark, two_pages):
    snaps, els = two_pages
    newer = P.match_results(els, snaps, with_order=True)
    older = P.match_results(els.where("snapshot_id = 1"), snaps, with_order=True)
    merged = R.upsert_results(R.upsert_results(newer.limit(0), newer), older)
    assert {r.hash_id: r.match_time for r in merged.collect()}[ALPHA] == 1564660800


def test_versioned_store_writes_new_versions(spark, two_pages):
    snaps, els = two_pages
    store = P.ResultsStore(spark, fresh_dir(spark, "store-test"))
    initial = spark.createDataFrame([], schemas.RESULTS)
    assert store.merge(P.match_results(els, snaps, with_order=True), initial=initial) == 1
    assert store.merge(P.match_results(els, snaps, with_order=True)) == 2
    assert store.read(1).exceptAll(store.read(2)).count() == 0
    assert store.versions() == [1, 2]


def test_backfill_range_and_missing_pages(spark, two_pages):
    snaps, els = two_pages
    updates = P.backfill_updates(snaps, els, start=19300, end=19600, step=100)
    assert {r.hash_id for r in updates.collect()} == {ALPHA}
    missing = [r.offset for r in
               P.backfill_missing_pages(spark, snaps, 19300, 19600, 100).orderBy("offset").collect()]
    assert missing == [19400, 19500]


def html_page(headings, items):
    """A results page as markup; an item's lines stand in table cells."""
    body = "".join(f'<span class="standard-headline">{h}</span>' for h in headings)
    return body + "".join('<div class="result"><table><tr>' + "".join(
        f"<td>{line}</td>" for line in item) + "</tr></table></div>" for item in items)


ALPHA_LINES, BAD_SCORE = ["Alpha", "2 - 1", "Bravo", "Spring Cup", "bo3"], ["A", "2 - x", "B", "C", "bo1"]


@pytest.fixture
def stored_pages(spark):
    at = dt.datetime(2019, 8, 20, tzinfo=UTC)
    url = "https://r.test/results?offset=19300"
    pages = [html_page(["Results for August 14th 2019"], [ALPHA_LINES, BAD_SCORE]),
             html_page(["Featured results"], [ALPHA_LINES[:4]]), None]
    return spark.createDataFrame([(10 + i, "hltv_results", url, at, page, None)
                                  for i, page in enumerate(pages)], schemas.SNAPSHOTS)


def test_results_from_markup_have_the_values_of_the_page(stored_pages):
    expected = [(ALPHA, "Alpha", "Bravo", 2, 1, "Spring Cup", "bo3", 1565740800)]
    found = P.match_results_from_html(stored_pages).select(
        "hash_id", "team_1", "team_2", "team_1_score", "team_2_score", "tournament", "matchtype", "match_time")
    assert [tuple(r) for r in found.collect()] == expected
    backfilled = P.backfill_updates(stored_pages, None, from_html=True).select(found.columns)
    assert [tuple(r) for r in backfilled.collect()] == expected


def test_unreadable_results_are_listed_from_elements_and_markup(two_pages, stored_pages):
    snaps, els = two_pages
    found = P.results_rejects(snaps.union(stored_pages), els).collect()
    assert sorted((r.snapshot_id, r.pos, r.reason) for r in found) == [
        (2, 1, "score"), (10, 1, "score"), (11, -1, "date"), (11, 0, "lines"), (12, -1, "date")]
    assert {r.raw for r in found if r.snapshot_id == 2} == {"Golf\n2 - x\nHotel\nCup\nbo1"}
