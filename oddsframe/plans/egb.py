"""egb: flat lines, seven per upcoming match, to winner odds.

Page layout: six header lines, then matches of seven lines (``d.M`` date,
``H:m`` time, tournament, team, price, team, price); live games have six lines
and start with ``Live!``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import times
from oddsframe.functions.patterns import EGB_HEADER_LINES, EGB_LIVE, EGB_RECORD_WIDTH
from oddsframe.functions.prices import price_or_missing
from oddsframe.operators.conform import conform_odds
from oddsframe.operators.lines import (page_lines, records_view, segment_by_anchor,
                                       segment_fixed_width, trim_skip)
from oddsframe.operators.rejects import union_rejects

FIELDS = ["date", "time", "tournament", "team_1", "odds_1", "team_2", "odds_2"]


def egb_pages(snapshots: DataFrame) -> DataFrame:
    """egb pages with text, header lines dropped."""
    return trim_skip(page_lines(snapshots.where(F.col("feed") == "egb")), EGB_HEADER_LINES)


def egb_records(snapshots: DataFrame, keep_last: bool = False) -> DataFrame:
    """Records of egb pages: ``snapshot_id, record_no, pos, tokens`` (+ capture keys).

    Pages of six lines or fewer have no records (they are rejected).
    """
    pages = egb_pages(snapshots).where(F.col("n_lines") > EGB_HEADER_LINES)
    return records_view(segment_by_anchor(pages, keep_last=keep_last),
                        extra=["feed", "captured_at"])


def records_to_columns(records: DataFrame) -> DataFrame:
    """Records of exactly seven tokens, fields named; other lengths give nothing."""
    return (records.where(F.size("tokens") == EGB_RECORD_WIDTH)
            .select("*", *[F.get("tokens", i).alias(name) for i, name in enumerate(FIELDS)])
            .drop("tokens"))


def match_time(date: str = "date", time_: str = "time", year: str = "capture"):
    """Match time of an egb row: ``capture`` year (29 February fails) or ``nearest``."""
    if year == "nearest":
        month, day = times.day_month(F.col(date))
        hour, minute = times.hour_minute(F.col(time_))
        return times.in_nearest_year(F.col("captured_at"), month, day, hour, minute)
    if year != "capture":
        raise ValueError(f"unknown year rule {year!r}")
    return times.day_month_time(F.col(date), F.col(time_), times.utc_year(F.col("captured_at")))


def egb_odds(snapshots: DataFrame, keep_last: bool = False, year: str = "capture") -> DataFrame:
    """Winner odds for upcoming egb matches, one row per seven-token record.

    ``keep_last`` recovers each page's final record, which was historically
    dropped; ``year='nearest'`` picks the match year closest to the capture.
    """
    return odds_of_records(egb_records(snapshots, keep_last=keep_last), year=year)


def odds_of_records(records: DataFrame, year: str = "capture") -> DataFrame:
    """Odds rows of already segmented egb records (see ``egb_records``)."""
    rows = records_to_columns(records)
    return conform_odds(
        rows, team_1=F.col("team_1"), team_2=F.col("team_2"),
        odds_1=price_or_missing(F.col("odds_1")), odds_2=price_or_missing(F.col("odds_2")),
        bet_type="winner", match_time=times.or_missing(match_time(year=year)),
        tournament=F.col("tournament"), source="egb")


def egb_rejects(snapshots: DataFrame, keep_last: bool = False,
                records: DataFrame | None = None) -> DataFrame:
    """Pages of six lines or fewer, and records that are neither matches nor live games.

    ``records`` are the pages' segmented records if already computed.
    """
    if records is None:
        records = egb_records(snapshots, keep_last=keep_last)
    pages = egb_pages(snapshots)
    short = (pages.where(F.col("n_lines") <= EGB_HEADER_LINES)
             .select("snapshot_id", "feed", F.lit(0).alias("pos"),
                     F.lit("page has no lines after the header").alias("reason"),
                     F.col("page_text").alias("raw")))
    odd = (records
           .where((F.size("tokens") != EGB_RECORD_WIDTH)
                  & ~((F.get("tokens", 0) == EGB_LIVE) & (F.size("tokens") == EGB_RECORD_WIDTH - 1)))
           .select("snapshot_id", "feed", "pos",
                   F.format_string("record of %d lines", F.size("tokens")).alias("reason"),
                   F.array_join("tokens", "\n").alias("raw")))
    return union_rejects(short, odd)


def fixed_width_records(snapshots: DataFrame, start: int = 6, stop: int = 216,
                        width: int = EGB_RECORD_WIDTH) -> DataFrame:
    """egb lines ``start <= pos < stop`` cut into records of ``width`` lines."""
    pages = page_lines(snapshots.where(F.col("feed") == "egb"))
    return records_view(segment_fixed_width(pages, start, stop, width)).drop("pos")
