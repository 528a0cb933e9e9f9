"""Projection of any feed's parsed rows onto the odds history columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.patterns import MISSING
from oddsframe.functions.times import epoch_seconds
from oddsframe.schemas import ODDS_OUTPUT


def _num(value, dtype: str) -> Column:
    col = value if isinstance(value, Column) else F.lit(value)
    return F.coalesce(col.cast(dtype), F.lit(MISSING).cast(dtype))


def conform_odds(df: DataFrame, *, team_1: Column, team_2: Column, odds_1: Column,
                 odds_2: Column, draw: Column | float = MISSING,
                 bet_type: Column | str, match_time: Column | int = MISSING,
                 tournament: Column, source: Column | str,
                 captured_at: Column | None = None) -> DataFrame:
    """The rows of ``df`` as odds: ``snapshot_id`` then the ten history columns.

    Constants fill the columns a feed does not show, ``scrape_time`` is the
    capture's epoch seconds, and missing prices and times become -1 so that no
    numeric column holds null.
    """
    captured_at = F.col("captured_at") if captured_at is None else captured_at
    return df.select(
        F.col("snapshot_id").cast("long").alias("snapshot_id"),
        team_1.cast("string").alias("team_1"),
        team_2.cast("string").alias("team_2"),
        _num(odds_1, "double").alias("team_1_winner_odds"),
        _num(odds_2, "double").alias("team_2_winner_odds"),
        _num(draw, "double").alias("draw_odds"),
        (bet_type if isinstance(bet_type, Column) else F.lit(bet_type)).cast("string")
        .alias("bet_type"),
        epoch_seconds(captured_at).cast("long").alias("scrape_time"),
        _num(match_time, "long").alias("match_time"),
        tournament.cast("string").alias("tournament_name"),
        (source if isinstance(source, Column) else F.lit(source)).cast("string").alias("source"),
    )


def union_feeds(*odds: DataFrame) -> DataFrame:
    """Bag union of odds from several feeds; every row keeps its multiplicity."""
    frames = [o.select(*ODDS_OUTPUT) for o in odds]
    return reduce(lambda a, b: a.unionByName(b), frames)
