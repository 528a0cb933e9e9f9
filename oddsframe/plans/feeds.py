"""All odds feeds together: the odds history, text from markup, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.patterns import TEXT_FEED_CONTAINERS
from oddsframe.operators.conform import union_feeds
from oddsframe.operators.rejects import union_rejects
from oddsframe.plans import egb, ggbet, hltv, rivalry
from oddsframe.sources.markup import select_elements

ODDS_FEEDS = ("egb", "ggbet", "hltv", "rivalry")


def parse_feeds(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Each odds feed's pages parsed into the units that both its odds and its
    rejects derive from: egb records, governed ggbet records, judged hltv
    sections and gathered rivalry ``VS`` records."""
    return {"egb": egb.egb_records(snapshots), "ggbet": ggbet.governed_records(snapshots),
            "hltv": hltv.sections(snapshots), "rivalry": rivalry.anchor_records(snapshots)}


def odds_history(snapshots: DataFrame, parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """The bag union of the four odds feeds' rows (no deduplication).

    ``parsed`` is the result of ``parse_feeds`` if already computed, so a job
    that also needs the rejects parses every page once.
    """
    p = parse_feeds(snapshots) if parsed is None else parsed
    return union_feeds(egb.odds_of_records(p["egb"]), ggbet.odds_of_records(p["ggbet"]),
                       hltv.odds_of_sections(p["hltv"]), rivalry.odds_of_anchors(p["rivalry"]))


def odds_rejects(snapshots: DataFrame, parsed: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rejected pages, sections and records of the four odds feeds.

    A page stored with neither text nor markup is rejected as such.
    """
    nothing = (snapshots.where(F.col("feed").isin(*ODDS_FEEDS) & F.col("text").isNull()
                               & F.col("html").isNull())
               .select(F.col("snapshot_id").cast("long"), "feed",
                       F.lit(None).cast("int").alias("pos"),
                       F.lit("page without content").alias("reason"),
                       F.lit(None).cast("string").alias("raw")))
    p = parse_feeds(snapshots) if parsed is None else parsed
    return union_rejects(nothing, egb.egb_rejects(snapshots, records=p["egb"]),
                         ggbet.ggbet_rejects(snapshots, records=p["ggbet"]),
                         hltv.hltv_rejects(snapshots, secs=p["hltv"]),
                         rivalry.rivalry_rejects(snapshots, anchors=p["rivalry"]))


def text_from_markup(snapshots: DataFrame, only_missing: bool = True) -> DataFrame:
    """Text-feed captures with ``text`` derived from their markup.

    The text is that of the feed's container element (the first match), one
    line per innermost block. With ``only_missing`` only captures that stored
    no text are returned.
    """
    feeds = list(TEXT_FEED_CONTAINERS)
    pages = snapshots.where(F.col("feed").isin(feeds) & F.col("html").isNotNull())
    if only_missing:
        pages = pages.where(F.col("text").isNull())
    parsed = select_elements(pages.drop("text"), {"html": sorted(set(TEXT_FEED_CONTAINERS.values()))})
    def first_match(selector: str):
        return F.get(F.filter("html_elements", lambda e: e["selector"] == selector), 0)

    container = F.lit(None).cast("string")
    for feed, selector in TEXT_FEED_CONTAINERS.items():
        container = F.when(F.col("feed") == feed, first_match(selector)["text"]).otherwise(container)
    return parsed.select("snapshot_id", "feed", "url", "captured_at",
                         F.lit(None).cast("string").alias("html"), container.alias("text"))


def text_feed_odds_from_html(snapshots: DataFrame) -> DataFrame:
    """Odds from egb, ggbet and rivalry captures that stored only markup."""
    def derived(feed: str) -> DataFrame:
        # The filter stands before the parser, so each page is parsed once.
        return text_from_markup(snapshots.where(F.col("feed") == feed))

    return union_feeds(egb.egb_odds(derived("egb")), ggbet.ggbet_odds(derived("ggbet")),
                       rivalry.rivalry_odds(derived("rivalry")))
