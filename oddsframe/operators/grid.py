"""Bookmaker grids: provider columns, tournament sections, price cells, pairing.

A grid page has a header row of provider cells (some hidden), then tournament
sections; in each section every match takes two rows, one per team, with one
price cell per bookmaker. Cells are matched to teams, formats and opposite
cells by position alone: with N visible bookmakers, cell k belongs to team
``k div N`` and format ``k div 2N``, and a first-team cell k pairs with k+N.

Splitting pages into sections and sections into cells is string work done by
Spark; the HTML of each section and cell is read by the element extractor;
numbering, labelling and pairing run on each section's arrays in its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import arrays as A
from oddsframe.functions.patterns import (HLTV_CELL_END, HLTV_CELL_MARKER, HLTV_FORMAT_CLASS,
                                          HLTV_HIDDEN, HLTV_NOT_FOUND, HLTV_PRICE_PROVIDER,
                                          HLTV_PROVIDER_CLASS, HLTV_PROVIDER_PREFIX_LEN,
                                          HLTV_SECTION_MARKER, HLTV_TEAM_CLASS)
from oddsframe.sources.markup import select_elements


def _quoted(literal: str) -> str:
    return "\\Q" + literal + "\\E"


def _visible_providers(elements: Column) -> Column:
    """Class attributes of the provider cells that are not hidden, in page order."""
    return F.transform(
        F.filter(elements, lambda e: (e["selector"] == "." + HLTV_PROVIDER_CLASS)
                 & ~e["class_attr"].contains(HLTV_HIDDEN)), lambda e: e["class_attr"])


def count_providers(pages: DataFrame) -> DataFrame:
    """Add ``n_providers`` and ``providers`` from each page's provider cells.

    Visible cells are those whose class attribute lacks ``hidden``; repeats
    count. ``providers`` lists their class attributes without the first 27
    characters, sorted.
    """
    parsed = select_elements(pages, {"html": ["." + HLTV_PROVIDER_CLASS]}, drop=False)
    return (parsed.withColumn("_visible", _visible_providers(F.col("html_elements")))
            .withColumn("n_providers", F.size("_visible").cast("long"))
            .withColumn("providers", F.array_sort(F.transform(
                "_visible", lambda c: F.substring(c, HLTV_PROVIDER_PREFIX_LEN + 1, 1 << 30))))
            .drop("_visible", "html_elements"))


def _cell_pieces(section: Column) -> Column:
    """A section cut at ``/td>``: the pieces with a price cell, each with its end put back."""
    return F.transform(
        F.filter(F.split(section, _quoted(HLTV_CELL_END), -1),
                 lambda p: p.contains(HLTV_CELL_MARKER)),
        lambda p: F.concat(p, F.lit(HLTV_CELL_END)))


def read_sections(pages: DataFrame) -> DataFrame:
    """One row per section: the markup from each section header to the next.

    A page goes through the markup parser once, in fragments: what stands before
    the first section, the sections, and their price cells. Adds ``n_providers``
    of the page, ``section_no`` (from 1), ``section_text``, ``tournament_name``
    (text of the first child of the section's header), ``teams`` and ``formats``
    (texts of ``div.team-name`` and ``div.bet-best-of``, in order, untrimmed) and
    ``cells``: per price cell the bookmaker (after the last hyphen of the first
    top-level class containing the provider class, else 'Not Found') and the
    cell's text.
    """
    keep = [c for c in pages.columns if c != "html"]
    parts = F.split(F.col("html"), _quoted(HLTV_SECTION_MARKER), -1)
    fragments = F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
        F.concat(F.lit(HLTV_SECTION_MARKER), p)))
    pages = A.materialize(pages, {"fragments": fragments}).drop("html")
    pages = A.materialize(pages, {"_cells": F.transform(
        "fragments", lambda f, i: F.when(i == 0, F.array().cast("array<string>"))
        .otherwise(_cell_pieces(f)))})
    pages = pages.select(*keep, "fragments", F.flatten("_cells").alias("cell_pieces"),
                         F.transform("_cells", F.size).alias("_counts"))
    parsed = select_elements(pages, {
        "fragments": [":root", "." + HLTV_PROVIDER_CLASS, ".event-header",
                      f"div.{HLTV_TEAM_CLASS}", f"div.{HLTV_FORMAT_CLASS}"],
        "cell_pieces": [":root", "*"]})

    before = lambda i: F.aggregate(F.slice("_counts", F.lit(1), i), F.lit(0), lambda n, c: n + c)
    sections = F.transform("fragments_elements", lambda elements, i: F.struct(
        i.alias("section_no"), elements.alias("elements"),
        A.take(F.col("cell_pieces_elements"), before(i), F.get("_counts", i)).alias("cells")))
    providers = _visible_providers(F.flatten("fragments_elements"))
    rows = A.explode_rows(
        parsed.withColumns({"n_providers": F.size(providers).cast("long"), "_sections": sections}),
        "_sections", "s", *keep, "n_providers").where("s.section_no > 0")

    def texts(selector: str) -> Column:
        return F.transform(F.filter("s.elements", lambda e: e["selector"] == selector),
                           lambda e: e["raw_text"])

    def first(elements: Column | str, selector: str) -> Column:
        return F.get(F.filter(elements, lambda e: e["selector"] == selector), 0)

    def cell(piece: Column) -> Column:
        tops = F.filter(piece, lambda e: (e["depth"] == 0) & e["class_attr"].isNotNull())
        classes = F.transform(tops, lambda e: F.array_join(
            F.filter(F.split(e["class_attr"], r"\s+"), lambda c: c != ""), " "))
        provider = F.get(F.filter(classes, lambda c: c.contains(HLTV_PRICE_PROVIDER)), 0)
        return F.struct(F.coalesce(F.substring_index(provider, "-", -1), F.lit(HLTV_NOT_FOUND))
                        .alias("bookmaker"), first(piece, ":root")["raw_text"].alias("price_text"))

    return A.materialize(rows, {
        "section_no": F.col("s.section_no"),
        "section_text": first("s.elements", ":root")["text"],
        "tournament_name": first("s.elements", ".event-header")["first_child_text"],
        "teams": texts(f"div.{HLTV_TEAM_CLASS}"),
        "formats": texts(f"div.{HLTV_FORMAT_CLASS}"),
        "cells": F.transform("s.cells", cell),
    }).drop("s")


def label_and_pair(sections: DataFrame) -> DataFrame:
    """Number visible cells, label them, pair them, and judge each section.

    Needs ``n_providers``, ``teams``, ``formats`` and ``cells``. Adds
    ``visible`` (numbered cells with team and format), ``pairs`` and
    ``problem``: null for a readable section, else why it is rejected. Only
    rejected sections keep their ``section_text``.
    """
    n = F.col("n_providers").cast("int")
    visible = F.filter("cells", lambda c: ~c["bookmaker"].contains(HLTV_HIDDEN))
    sections = A.materialize(sections, {"_vis": visible})
    vis = F.col("_vis")
    labelled = F.transform(vis, lambda c, k: F.struct(
        k.alias("cell_no"), c["bookmaker"].alias("bookmaker"), c["price_text"].alias("price_text"),
        F.when(n > 0, F.get(F.col("teams"), F.floor(k / n).cast("int"))).alias("team"),
        F.when(n > 0, F.get(F.col("formats"), F.floor(k / (2 * n)).cast("int"))).alias("format")))
    sections = A.materialize(sections, {"visible": labelled})
    lab = F.col("visible")
    count = F.size(lab)
    firsts = F.filter(lab, lambda c, k: F.pmod(F.floor(k / n), F.lit(2)) == 0)
    pairs = F.transform(firsts, lambda c: F.struct(
        c["cell_no"].alias("cell_no"), c["team"].alias("team_1"),
        F.get(lab, c["cell_no"] + n)["team"].alias("team_2"),
        c["bookmaker"].alias("bookmaker"), c["format"].alias("format"),
        c["price_text"].alias("price_1_text"),
        F.get(lab, c["cell_no"] + n)["price_text"].alias("price_2_text"),
        (c["cell_no"] + n < count).alias("paired")))
    unlabelled = F.exists(lab, lambda c: c["team"].isNull() | c["format"].isNull())
    problem = (F.when(n <= 0, F.lit("no visible bookmaker"))
               .when(unlabelled, F.lit("too few teams or formats")))
    sections = sections.withColumn("problem", problem)
    sections = sections.withColumn("pairs", F.when(F.col("problem").isNull(), pairs))
    return (sections.withColumn("problem", F.coalesce(
        F.col("problem"),
        F.when(F.exists("pairs", lambda p: ~p["paired"]), F.lit("unpaired cell"))))
        .withColumn("section_text", F.when(F.col("problem").isNotNull(), F.col("section_text")))
        .drop("_vis"))
