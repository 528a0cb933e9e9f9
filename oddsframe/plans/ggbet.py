"""ggbet: records under tournament headings to winner and three-way odds.

Page layout: a menu up to a ``RESULTS`` line, then match records, each ending
with a Total/Over/Under market and its numbers. A record that names a
tournament before its time token is a heading; it sets the tournament and the
market type (``1X2`` board: three-way, ``WINNER`` board: winner) of the
records that follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import times
from oddsframe.functions.arrays import explode_rows
from oddsframe.functions.patterns import GGBET_FIXED_YEAR, GGBET_MENU_END, GGBET_VERSUS
from oddsframe.functions.prices import to_price
from oddsframe.operators import markets
from oddsframe.operators.conform import conform_odds
from oddsframe.operators.lines import (page_lines, records_view, segment_by_terminator,
                                       trim_after)
from oddsframe.operators.rejects import union_rejects

RECORD_COLUMNS = ["snapshot_id", "feed", "captured_at", "record_no", "pos", "tokens", "cut",
                  "is_heading", "tournament_name", "bet_type"]


def ggbet_pages(snapshots: DataFrame) -> DataFrame:
    """ggbet pages with text, cut into records after the menu."""
    pages = trim_after(page_lines(snapshots.where(F.col("feed") == "ggbet")), GGBET_MENU_END)
    return segment_by_terminator(pages)


def ggbet_records(snapshots: DataFrame) -> DataFrame:
    """One row per record: ``snapshot_id, record_no, pos, tokens`` (+ capture keys)."""
    return records_view(ggbet_pages(snapshots), extra=["feed", "captured_at"])


def described_records(snapshots: DataFrame) -> DataFrame:
    """Records with their cut, heading flag and name, and own market type."""
    pages = markets.describe_records(ggbet_pages(snapshots))
    rows = explode_rows(pages, "records", "r", "snapshot_id", "feed", "captured_at")
    return rows.select("snapshot_id", "feed", "captured_at", "r.*")


def governed_records(snapshots: DataFrame) -> DataFrame:
    """Records that have a governing heading, with its tournament and market type."""
    pages = markets.fill_group_header(markets.describe_records(ggbet_pages(snapshots)))
    rows = explode_rows(pages, "records", "r", "snapshot_id", "feed", "captured_at")
    return rows.select("snapshot_id", "feed", "captured_at", "r.*")


def match_time(year: str | int = GGBET_FIXED_YEAR):
    """Match time from the cut token ('H:m') and the next one ('MMM d').

    ``year`` is a fixed year (2019 historically), ``'capture'`` for the
    capture's year, or ``'nearest'`` for the year closest to the capture.
    """
    tokens = F.col("tokens")
    time_ = F.get(tokens, F.col("cut"))
    date = F.when(F.col("cut") >= 0, F.get(tokens, F.col("cut") + 1))
    if year == "nearest":
        month, day = times.month_day(date)
        hour, minute = times.hour_minute(time_)
        return times.in_nearest_year(F.col("captured_at"), month, day, hour, minute)
    if year == "capture":
        y = times.utc_year(F.col("captured_at"))
    elif isinstance(year, int):
        y = F.lit(year)
    else:
        raise ValueError(f"unknown year rule {year!r}")
    return times.month_day_time(date, time_, y)


def ggbet_odds(snapshots: DataFrame, year: str | int = GGBET_FIXED_YEAR,
               draw_second: bool = False) -> DataFrame:
    """Winner and three-way odds of every governed ggbet record that has an ``X``.

    Prices follow the governing heading's market; one bad price voids all
    three. ``draw_second`` reads three-way boards as home, draw, away.
    """
    return odds_of_records(governed_records(snapshots), year=year, draw_second=draw_second)


def odds_of_records(rows: DataFrame, year: str | int = GGBET_FIXED_YEAR,
                    draw_second: bool = False) -> DataFrame:
    """Odds rows of already governed ggbet records (see ``governed_records``)."""
    rows = markets.with_market_prices(rows, draw_second=draw_second)
    rows = rows.where((F.col("x") >= 1) & F.col("team_2").isNotNull())
    return conform_odds(rows, team_1=F.col("team_1"), team_2=F.col("team_2"),
                        odds_1=F.col("team_1_winner_odds"), odds_2=F.col("team_2_winner_odds"),
                        draw=F.col("draw_odds"), bet_type=F.col("bet_type"),
                        match_time=times.or_missing(match_time(year)),
                        tournament=F.col("tournament_name"), source="ggbet")


def ggbet_rejects(snapshots: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Governed records without an ``X`` between two teams, and pages without the menu end.

    ``records`` are the governed records if already computed.
    """
    rows = governed_records(snapshots) if records is None else records
    x = (F.array_position("tokens", GGBET_VERSUS) - 1).cast("int")
    team_2 = F.when(x >= 0, F.get("tokens", x + 1))
    bad = (rows.where(~((x >= 1) & team_2.isNotNull()))
           .select("snapshot_id", "feed", "pos",
                   F.when(x < 0, F.lit("record without X"))
                   .otherwise(F.lit("no team next to X")).alias("reason"),
                   F.array_join("tokens", "\n").alias("raw")))
    pages = trim_after(page_lines(snapshots.where(F.col("feed") == "ggbet")), GGBET_MENU_END)
    no_menu = (pages.where(~F.col("has_marker"))
               .select("snapshot_id", "feed", F.lit(None).cast("int").alias("pos"),
                       F.lit("page without RESULTS line").alias("reason"),
                       F.col("page_text").alias("raw")))
    return union_rejects(bad, no_menu)


def _side_market_rows(snapshots: DataFrame) -> DataFrame:
    rows = governed_records(snapshots).select("snapshot_id", "feed", "pos", "tournament_name", "tokens")
    return markets.side_market_fields(rows).where("ok")


def side_markets(snapshots: DataFrame) -> DataFrame:
    """Winner, handicap and map over/under markets of every governed ggbet record."""
    return (_side_market_rows(snapshots)
            .select(F.col("snapshot_id").cast("long"), "tournament_name", "time", "date",
                    "contestants", "winner_odds", "handicap_type", "handicap_odds",
                    "map_type", "map_total", "map_over_odds", "map_under_odds"))


def _typed_side_market_rows(snapshots: DataFrame) -> DataFrame:
    """Side-market rows with their match time and, where they cannot be typed, the ``reason``."""
    rows = _side_market_rows(snapshots).withColumn("match_time", times.month_day_time(
        F.col("date"), F.col("time"), F.lit(GGBET_FIXED_YEAR)))
    return rows.withColumn("reason", F.when(F.size("contestants") < 3, "fewer than two teams")
                           .when(F.col("match_time").isNull(), "no match time"))


def typed_side_markets(snapshots: DataFrame) -> DataFrame:
    """Matches of the side markets with numeric winner prices and an epoch match time.

    A price that is not a number is null. See ``side_market_rejects`` for rows
    without two teams or a match time.
    """
    return (_typed_side_market_rows(snapshots).where(F.col("reason").isNull())
            .select(F.col("snapshot_id").cast("long"), "tournament_name",
                    F.get("contestants", 0).alias("team_1"), F.get("contestants", 2).alias("team_2"),
                    to_price(F.get("winner_odds", 0)).alias("team_1_winner_odds"),
                    to_price(F.get("winner_odds", 1)).alias("team_2_winner_odds"), "match_time"))


def side_market_rejects(snapshots: DataFrame) -> DataFrame:
    """Side-market rows that ``typed_side_markets`` leaves out, with the reason."""
    rows = _typed_side_market_rows(snapshots).where(F.col("reason").isNotNull())
    return union_rejects(rows.withColumn("raw", F.array_join("tokens", "\n")))
