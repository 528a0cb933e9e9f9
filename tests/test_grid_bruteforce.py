"""The grid job against a plain-Python reading of the same pages, page by page.

No SQL can state the grid job (it reads markup), so this test reads every
grid page of the sample tables with a small, separate ``html.parser``
walker and the rules of the job, one page at a time, and compares the bag of
rows of every step (provider counts, sections, cells, labels, pairs, odds)
with what Spark returns over the whole table.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from oddsframe.plans import hltv, results
from oddsframe.sources.tables import Tables

SECTION = '<div class="event-header'
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}


class _Walk(HTMLParser):
    """Collects, for one fragment: class attributes of elements with their depth,
    texts of elements by class, the first child's text of the first element
    with a given class, and all text."""

    def __init__(self, want_classes=()):
        super().__init__(convert_charrefs=True)
        self.stack = []          # open elements with their text and first child's text
        self.tops = []           # (depth, class attribute) of every element
        self.texts = {c: [] for c in want_classes}
        self.all_text = []
        self.skip = 0
        self.opened = 0

    def handle_starttag(self, tag, attrs):
        cls = dict(attrs).get("class")
        if tag in ("script", "style"):
            self.skip += 1
        self.tops.append((len(self.stack), cls))
        for entry in self.stack:
            if entry["first"] is None:
                entry["first"] = []
            if entry["first_open"] is None:
                entry["first_open"] = len(self.stack)
        if tag in VOID:
            return
        self.opened += 1
        self.stack.append({"tag": tag, "classes": (cls or "").split(), "parts": [],
                           "first": None, "first_open": None, "order": self.opened})

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                for entry in self.stack[i:][::-1]:
                    self._close(entry)
                del self.stack[i:]
                return

    def _close(self, entry):
        for c in self.texts:
            if c in entry["classes"]:
                self.texts[c].append(entry)

    def handle_data(self, data):
        if self.skip:
            return
        self.all_text.append(data)
        depth = len(self.stack)
        for level, entry in enumerate(self.stack):
            entry["parts"].append(data)
            # Text belongs to the first child while that child is open, or is
            # itself the first child when it comes before any element.
            if entry["first"] is None:
                entry["first"] = [data]
                entry["first_open"] = -1
            elif entry["first_open"] == level + 1 and depth > level + 1:
                entry["first"].append(data)

    def done(self):
        for entry in self.stack[::-1]:
            self._close(entry)
        self.stack = []


def _walk(html, classes=()):
    w = _Walk(classes)
    w.feed(html)
    w.close()
    w.done()
    return w


def _div_texts(walk, cls):
    """Texts of the ``div`` elements of a class, in document order."""
    found = sorted(walk.texts[cls], key=lambda e: e["order"])
    return ["".join(e["parts"]) for e in found if e["tag"] == "div"]


def _price(text):
    s = re.sub(r"\s+", "", text or "")
    return float(s) if NUMBER.fullmatch(s) else -1.0


def _read_page(snapshot_id, scrape_time, html, out):
    """Append this page's rows of every grid step to the bags in ``out``."""
    page = _walk(html)
    visible = [cls for _d, cls in page.tops
               if cls is not None and "provider-cell" in cls.split() and "hidden" not in cls]
    n = len(visible)
    out["count_providers"].append((snapshot_id, n, tuple(sorted(c[27:] for c in visible))))
    for section_no, piece in enumerate(html.split(SECTION)[1:], start=1):
        section = SECTION + piece
        w = _walk(section, ("event-header", "team-name", "bet-best-of"))
        headers = sorted(w.texts["event-header"], key=lambda e: e["order"])
        tournament = None
        if headers:
            first = headers[0]["first"]
            tournament = "".join(first) if first is not None else None
        teams = _div_texts(w, "team-name")
        formats = _div_texts(w, "bet-best-of")
        out["split_sections"].append((snapshot_id, section_no, tournament, tuple(teams),
                                      tuple(formats)))
        cells = []
        for cell in section.split("/td>"):
            if "odds betting-list-odds" not in cell:
                continue
            cw = _walk(cell + "/td>")
            classes = [" ".join(cls.split()) for depth, cls in cw.tops
                       if depth == 0 and cls is not None]
            provider = next((c for c in classes if "betting-list-odds-provider" in c), None)
            bookmaker = provider.rsplit("-", 1)[-1] if provider is not None else "Not Found"
            if "hidden" not in bookmaker:
                cells.append((bookmaker, "".join(cw.all_text)))
        out["extract_price_cells"] += [(snapshot_id, section_no, k, b, t)
                                       for k, (b, t) in enumerate(cells)]
        if not cells or n == 0:
            continue
        if any(k // n >= len(teams) or k // (2 * n) >= len(formats) for k in range(len(cells))):
            continue
        out["label_price_cells"] += [(snapshot_id, section_no, k, b, t, teams[k // n],
                                      formats[k // (2 * n)]) for k, (b, t) in enumerate(cells)]
        firsts = [k for k in range(len(cells)) if (k // n) % 2 == 0]
        if any(k + n >= len(cells) for k in firsts):
            continue
        for k in firsts:
            p1, p2 = _price(cells[k][1]), _price(cells[k + n][1])
            out["pair_sides"].append((snapshot_id, section_no, k, teams[k // n],
                                      teams[(k + n) // n], cells[k][0], formats[k // (2 * n)],
                                      p1, p2))
            out["hltv_odds"].append((snapshot_id, teams[k // n], teams[(k + n) // n], p1, p2,
                                     -1.0, formats[k // (2 * n)], scrape_time, -1, tournament,
                                     cells[k][0] + " (hltv)"))


STEPS = ("count_providers", "split_sections", "extract_price_cells", "label_price_cells",
         "pair_sides", "hltv_odds")


def _expected(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "snapshots.parquet"),
                      columns=["snapshot_id", "feed", "captured_at", "html"]).to_pylist()
    out = {step: [] for step in STEPS}
    for r in t:
        if r["feed"] == "hltv" and r["html"] is not None:
            _read_page(r["snapshot_id"], math.floor(r["captured_at"].timestamp()), r["html"], out)
    return {step: Counter(rows) for step, rows in out.items()}


def _spark_rows(spark, tables_dir, step):
    snaps = Tables(spark, tables_dir).snapshots()
    df = {"count_providers": hltv.provider_counts, "split_sections": hltv.split_sections,
          "extract_price_cells": hltv.price_cells, "label_price_cells": hltv.labelled_cells,
          "pair_sides": hltv.pair_sides, "hltv_odds": hltv.hltv_odds}[step](snaps)
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_grid_steps_equal_a_page_by_page_reading(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    expected = _expected(tables_dir)
    assert sum(expected["hltv_odds"].values()) > 0
    for step in STEPS:
        got, want = _spark_rows(spark, tables_dir, step), expected[step]
        missing, extra = want - got, got - want
        assert not missing and not extra, (step, list(missing)[:2], list(extra)[:2])


def arrow_stages(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("MapInArrow")


def test_markup_passes_the_parser_once(spark, snapshot):
    pages = snapshot([(1, "hltv", None, "<p></p>")])
    assert arrow_stages(hltv.hltv_odds(pages)) == 1
    assert arrow_stages(results.match_results_from_html(pages)) == 1


def test_rejected_sections_keep_their_text(snapshot):
    page = ('<td class="provider-cell a"></td><div class="event-header"><a>Cup &amp; Co</a></div>'
            '<div class="team-name">Alpha</div>'
            '<td class="odds betting-list-odds betting-list-odds-provider-x">1.5</td>')
    row = hltv.hltv_rejects(snapshot([(1, "hltv", None, page)])).first()
    assert row["reason"] == "too few teams or formats"
    assert row["raw"].split("\n") == ["Cup & Co", "Alpha", "1.5"]
