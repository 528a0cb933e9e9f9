"""Declared schemas of the input tables and the column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
    T.StructField("text", T.StringType()),
])

ELEMENTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("selector", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("id_attr", T.StringType()),
    T.StructField("class_attr", T.StringType()),
    T.StructField("text", T.StringType()),
])

RESULTS = T.StructType([
    T.StructField("hash_id", T.StringType()),
    T.StructField("team_1", T.StringType()),
    T.StructField("team_2", T.StringType()),
    T.StructField("team_1_score", T.IntegerType()),
    T.StructField("team_2_score", T.IntegerType()),
    T.StructField("tournament", T.StringType()),
    T.StructField("matchtype", T.StringType()),
    T.StructField("match_time", T.LongType()),
])

ODDS_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The ten columns of the odds history, in the order the history stores them.
ODDS_COLUMNS = [
    "team_1", "team_2", "team_1_winner_odds", "team_2_winner_odds", "draw_odds",
    "bet_type", "scrape_time", "match_time", "tournament_name", "source",
]

# Odds rows as the jobs return them: the capture they came from, then the ten columns.
ODDS_OUTPUT = ["snapshot_id"] + ODDS_COLUMNS

RESULT_COLUMNS = [f.name for f in RESULTS.fields]

# The order that decides which occurrence of a result key is the newest.
WIN_ORDER_COLUMNS = ["win_captured_at", "win_snapshot_id", "win_pos"]

REJECTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw", T.StringType()),
])

REJECT_COLUMNS = [f.name for f in REJECTS.fields]
