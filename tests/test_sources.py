"""Sources: declared-schema reads, HTML extraction, historical CSV lines."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from oddsframe.plans import feeds
from oddsframe.sources import markup
from oddsframe.sources.odds_csv import load_odds_history
from oddsframe.sources.tables import Tables


def test_select_handles_scripts_entities_and_unclosed_tags():
    html = ('<script>var s = "</div>";</script><div id="c"><div>A &amp; B</div>'
            '<div></div><div> 1.64\n</div><p>open <b>bold<p>next</div>')
    els = markup.select(html, ["#c", "p"])
    box = [e for e in els if e["selector"] == "#c"][0]
    assert box["text"] == "A & B\n\n 1.64\n\nopen bold\nnext"
    assert [e["text"] for e in els if e["selector"] == "p"] == ["open bold", "next"]


def test_workers_get_few_long_pages_at_a_time(spark, monkeypatch):
    """Arrow batches are limited by markup, not only by their number of pages."""
    slices = markup._slices

    def checked(batch, columns, max_bytes):
        if batch.num_rows > 10:
            raise ValueError(f"{batch.num_rows} long pages in one batch")
        return slices(batch, columns, max_bytes)

    monkeypatch.setattr(markup, "_slices", checked)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        pages = spark.range(0, 60, 1, 1).selectExpr(
            "id", "if(id % 7 = 0, null, concat('<p>', id, repeat(' x', 10000 * int(id % 7 > 1)), '</p>')) html",
            "if(id % 5 = 0, null, array(concat('<b>', repeat('y', 20000), '</b>'), null)) parts")
        rows = markup.select_elements(pages, {"html": ["p"], "parts": ["b"]}).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r["id"] for r in rows] == list(range(60))
    for r in rows:
        texts = r["html_elements"] and [e["text"].split()[0] for e in r["html_elements"]]
        assert texts == (None if r["id"] % 7 == 0 else [str(r["id"])])
        parts = r["parts_elements"]
        assert parts is None if r["id"] % 5 == 0 else (len(parts[0][0]["text"]), parts[1]) == (20000, None)


def test_first_child_and_raw_text():
    els = markup.select('<div class="event-header x"><a>Cup &lt;1&gt;</a> tail</div>',
                        [".event-header"])
    assert els[0]["first_child_text"] == "Cup <1>"
    assert els[0]["raw_text"] == "Cup <1> tail"


def test_text_from_markup_matches_captured_text(spark, data_dir):
    """Where a capture stored both, text derived from markup equals the stored text."""
    snaps = Tables(spark, os.path.join(data_dir, "sf0.1")).snapshots()
    both = snaps.where("html IS NOT NULL AND text IS NOT NULL AND feed IN ('egb','ggbet','rivalry')")
    derived = feeds.text_from_markup(both, only_missing=False)
    pairs = derived.alias("d").join(both.alias("s"), "snapshot_id") \
        .selectExpr("d.text AS derived", "s.text AS stored").collect()
    assert pairs
    assert all(p.derived == p.stored for p in pairs)


def test_load_odds_history_parses_quotes_short_lines_and_returns(spark):
    # Made-up lines in the layout of the historical files.
    header = ",".join(["Date", "ID (FIFA)", "Season"] + [""] * 29)
    fields = ["14/08/2019", "ENG1", "2019"] + [""] * 29
    fields[8], fields[9], fields[12] = '"Alpha, FC"', '"Bra""vo"', "H"
    fields[23:26] = ["1.80", "3.60", "4.50"]
    fields[27:30] = ["1.75", "-", ""]
    full = ",".join(fields) + "\r"
    short = "15/08/2019,ENG1,2019,,,,,,Echo,Golf"
    lines = spark.createDataFrame(
        [("f.csv", 0, header), ("f.csv", 1, "sub"), ("f.csv", 2, "sub"),
         ("f.csv", 3, full), ("f.csv", 4, short), ("f.csv", 5, short)],
        "file_name string, line_no int, line string")
    got = {r.line_no: r for r in load_odds_history(lines).collect()}
    assert sorted(got) == [3, 4, 5]
    r = got[3]
    assert (r.home_team, r.away_team, r.result) == ("Alpha, FC", 'Bra"vo', "H")
    assert (r.pinnacle_home_odds, r.pinnacle_draw_odds, r.pinnacle_away_odds) == (1.8, 3.6, 4.5)
    assert (r.bet365_home_odds, r.bet365_draw_odds, r.bet365_away_odds) == (1.75, None, None)
    assert got[4].away_team == "Golf" and got[4].pinnacle_home_odds is None


def test_load_odds_history_row_count(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "odds_csv_lines.parquet")
    got = load_odds_history(Tables(spark, os.path.join(data_dir, "sf0.01")).odds_csv_lines())
    expected = duckdb.sql(f"SELECT count(*) FROM '{path}' WHERE line_no >= 3").fetchall()[0][0]
    assert got.count() == expected


def _csv_rows_by_hand(tables_dir):
    """The historical odds rows read line by line with Python's csv module."""
    number = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    lines = pq.read_table(os.path.join(tables_dir, "odds_csv_lines.parquet")).to_pylist()
    rows = []
    for r in lines:
        if r["line_no"] < 3:
            continue
        fields = next(csv.reader([r["line"].rstrip("\r")]), [])

        def text(i):
            return fields[i] if i < len(fields) and fields[i] != "" else None

        def price(i):
            s = re.sub(r"\s+", "", text(i) or "")
            return float(s) if number.fullmatch(s) else None

        rows.append((r["file_name"], r["line_no"], *[text(i) for i in (0, 1, 2, 8, 9, 12)],
                     *[price(i) for i in (23, 24, 25, 27, 28, 29)]))
    return Counter(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_odds_history_equals_a_line_by_line_reading(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    got = Counter(tuple(r) for r in
                  load_odds_history(Tables(spark, tables_dir).odds_csv_lines()).collect())
    want = _csv_rows_by_hand(tables_dir)
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing)[:2], list(extra)[:2])


def test_snapshots_round_trip_through_json(spark, data_dir, tmp_path):
    from oddsframe.sources.tables import read_snapshots
    path = os.path.join(data_dir, "sf0.001", "snapshots.parquet")
    parquet = read_snapshots(spark, path)
    parquet.write.json(str(tmp_path / "snapshots-json"))
    back = read_snapshots(spark, str(tmp_path / "snapshots-json"), fmt="json")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in parquet.collect())


def test_feed_filter_reaches_the_scan(spark, data_dir):
    from oddsframe.sources.tables import read_snapshots
    df = read_snapshots(spark, os.path.join(data_dir, "sf0.001", "snapshots.parquet"),
                        feed="egb").select("snapshot_id", "text")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(feed,egb)" in plan
    assert "html" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_loose_pages_read_with_stable_ids(spark, tmp_path):
    from oddsframe.sources.tables import read_loose_pages
    # Two made-up pages saved as loose files.
    (tmp_path / "a.html").write_text("<html><div class='x'>one</div></html>")
    (tmp_path / "b.html").write_text("<html><div class='x'>two\nlines</div></html>")
    first = {r.url: r for r in read_loose_pages(spark, str(tmp_path), "hltv").collect()}
    again = {r.url: r for r in read_loose_pages(spark, str(tmp_path), "hltv").collect()}
    assert len(first) == 2
    assert {u: r.snapshot_id for u, r in first.items()} == \
        {u: r.snapshot_id for u, r in again.items()}
    assert sorted(r.html for r in first.values())[1].endswith("two\nlines</div></html>")
    assert all(r.feed == "hltv" and r.text is None for r in first.values())


def test_void_elements_are_found_in_document_order():
    page = '<div><img class="logo"><p class="logo">x</p><input id="q"></div>'
    found = [(e["selector"], e["pos"], e["tag"]) for e in markup.select(page, ["img", ".logo", "#q"])]
    assert found == [("#q", 0, "input"), (".logo", 0, "img"), (".logo", 1, "p"), ("img", 0, "img")]
