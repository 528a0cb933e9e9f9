"""rivalry: fields around each ``VS`` token to winner odds.

Page layout: a title line, then matches as time, tournament, format, team 1,
price 1, ``VS``, price 2, team 2, with day labels (``Today``, ``Tomorrow``,
long dates) in between, and a footer line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import times
from oddsframe.functions.arrays import explode_rows
from oddsframe.functions.patterns import (RIVALRY_ANCHOR, RIVALRY_FOOTER, RIVALRY_OFFSETS,
                                          RIVALRY_TITLE, RIVALRY_TODAY, RIVALRY_TOMORROW)
from oddsframe.functions.prices import price_or_missing
from oddsframe.operators.anchors import fill_day_label, gather_around_anchor
from oddsframe.operators.conform import conform_odds
from oddsframe.operators.lines import page_lines, trim_between
from oddsframe.operators.rejects import union_rejects

DAY_LABELS = {RIVALRY_TODAY: 0, RIVALRY_TOMORROW: 1}


def rivalry_pages(snapshots: DataFrame) -> DataFrame:
    """rivalry pages with text, kept to the lines between title and footer."""
    pages = page_lines(snapshots.where(F.col("feed") == "rivalry"))
    return trim_between(pages, RIVALRY_TITLE, RIVALRY_FOOTER)


def labelled_pages(snapshots: DataFrame, absolute_dates: bool = False) -> DataFrame:
    """rivalry pages with ``days``: the day label in force at every kept line."""
    return fill_day_label(rivalry_pages(snapshots), DAY_LABELS, long_dates=absolute_dates)


def anchor_records(snapshots: DataFrame, absolute_dates: bool = False) -> DataFrame:
    """One row per ``VS`` token with its fields, day and a ``complete`` flag."""
    pages = gather_around_anchor(labelled_pages(snapshots, absolute_dates),
                                 RIVALRY_ANCHOR, RIVALRY_OFFSETS)
    rows = explode_rows(pages, "anchors", "a", "snapshot_id", "feed", "captured_at")
    return rows.select("snapshot_id", "feed", "captured_at", "a.*")


def usable_records(snapshots: DataFrame, absolute_dates: bool = False) -> DataFrame:
    """Anchor records with every offset present and a day label."""
    return usable(anchor_records(snapshots, absolute_dates))


def usable(anchors: DataFrame) -> DataFrame:
    """The gathered records with every offset present and a day label."""
    return anchors.where(F.col("complete") & F.col("day").isNotNull()).drop("complete")


def match_time(zero_seconds: bool = False):
    """The time token on the record's day, with the capture's seconds unless
    ``zero_seconds``."""
    secs = 0 if zero_seconds else times.second_of_minute(F.col("captured_at"))
    return times.relative_time(F.col("day"), F.col("time"), secs)


def rivalry_odds(snapshots: DataFrame, absolute_dates: bool = False,
                 zero_seconds: bool = False) -> DataFrame:
    """Winner odds, one row per usable ``VS`` record.

    ``absolute_dates`` lets long date labels set the day; ``zero_seconds``
    puts match times on whole minutes.
    """
    return odds_of_anchors(anchor_records(snapshots, absolute_dates), zero_seconds)


def odds_of_anchors(anchors: DataFrame, zero_seconds: bool = False) -> DataFrame:
    """Odds rows of already gathered ``VS`` records (see ``anchor_records``)."""
    rows = usable(anchors)
    return conform_odds(
        rows, team_1=F.col("team_1"), team_2=F.col("team_2"),
        odds_1=price_or_missing(F.col("odds_1")), odds_2=price_or_missing(F.col("odds_2")),
        bet_type="winner", match_time=times.or_missing(match_time(zero_seconds)),
        tournament=F.col("tournament"), source="rivalry")


def rivalry_rejects(snapshots: DataFrame, absolute_dates: bool = False,
                    anchors: DataFrame | None = None) -> DataFrame:
    """Pages missing the title or footer, and ``VS`` records without a day or a field.

    ``anchors`` are the gathered ``VS`` records if already computed.
    """
    pages = rivalry_pages(snapshots)
    no_markers = (pages.where(~F.col("has_markers"))
                  .select("snapshot_id", "feed", F.lit(None).cast("int").alias("pos"),
                          F.lit("page without title or footer line").alias("reason"),
                          F.col("page_text").alias("raw")))
    recs = anchor_records(snapshots, absolute_dates) if anchors is None else anchors
    bad = (recs.where(~F.col("complete") | F.col("day").isNull())
           .select("snapshot_id", "feed", "pos",
                   F.when(~F.col("complete"), F.lit("field outside the page"))
                   .otherwise(F.lit("VS before any day label")).alias("reason"),
                   F.concat_ws("\n", *[F.col(c) for c in RIVALRY_OFFSETS]).alias("raw")))
    return union_rejects(no_markers, bad)
