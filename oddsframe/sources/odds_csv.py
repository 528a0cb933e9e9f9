"""Historical football odds files, stored as one row per raw CSV line.

Each file has a header line and two sub-header lines, then one line per match.
Lines are parsed by Spark's CSV parser (``from_csv``), quoted fields may hold
commas and doubled quotes, and short lines leave the missing fields null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.prices import to_price

HEADER_LINES = 3
# Enough string columns to hold the widest line the files carry.
WIDTH = 48
_SCHEMA = ", ".join(f"c{i} string" for i in range(WIDTH))
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Output column -> zero-based field position, in output order.
TEXT_FIELDS = {"dates": 0, "ID": 1, "season": 2, "home_team": 8, "away_team": 9, "result": 12}
PRICE_FIELDS = {"pinnacle_home_odds": 23, "pinnacle_draw_odds": 24, "pinnacle_away_odds": 25,
                "bet365_home_odds": 27, "bet365_draw_odds": 28, "bet365_away_odds": 29}


def load_odds_history(lines: DataFrame) -> DataFrame:
    """Match rows of every file: dates, league, season, teams, result and prices.

    Header and sub-header lines (0 to 2) are excluded; trailing carriage
    returns are ignored; empty fields give null; prices are doubles, null when
    empty, non-numeric or absent. Repeated lines are kept.
    """
    body = lines.where(F.col("line_no") >= HEADER_LINES)
    clean = F.regexp_replace("line", "\r+$", "")
    parsed = body.select("file_name", "line_no",
                         F.from_csv(clean, _SCHEMA, _CSV_OPTIONS).alias("f"))

    def field(i: int):
        v = F.col(f"f.c{i}")
        return F.when(v != "", v)

    cols = [field(i).alias(name) for name, i in TEXT_FIELDS.items()]
    cols += [to_price(field(i)).alias(name) for name, i in PRICE_FIELDS.items()]
    return parsed.select("file_name", F.col("line_no").cast("int"), *cols)
