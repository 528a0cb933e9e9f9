"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each ``.sql`` file sits beside the code of the job it checks and is named for
what it computes; this module collects them by job name. Some files are
templates: the keyed results of a chosen set of pages, the merge of keyed
updates into the stored table, and the feed jobs with their opt-in rules
(year placement, board order, long date labels). A feed job's SQL marks its
final result with ``-- result``; the common table expressions before it also
state the job's steps.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _sql(rel: str) -> str:
    return (_HERE / rel).read_text()


def _keyed(page_filter: str) -> str:
    return _sql("plans/keyed_results.sql").replace("{page_filter}", page_filter)


def _merged(updates: str) -> str:
    body = "\n".join(line for line in updates.splitlines() if not line.startswith("--"))
    return _sql("plans/merged_results.sql").replace("{updates}", body)


# Step-level results stated over the stages of the ggbet and rivalry SQL.
GGBET_RECORDS = "SELECT snapshot_id, CAST(record_no AS INTEGER) AS record_no, r AS tokens FROM records"
GGBET_HEADINGS = """SELECT snapshot_id, CAST(record_no AS INTEGER) AS record_no, is_heading,
       CASE WHEN is_heading THEN cands[1] END AS tournament_name FROM headed"""
GGBET_MARKETS = """SELECT snapshot_id, CAST(record_no AS INTEGER) AS record_no, own_type AS bet_type
FROM described"""
GGBET_GOVERNED = """SELECT snapshot_id, CAST(record_no AS INTEGER) AS record_no, tournament_name, bet_type
FROM governed WHERE tournament_name IS NOT NULL"""
GGBET_MARKET_PRICES = """SELECT snapshot_id, CAST(record_no AS INTEGER) AS record_no, team_1, team_2,
       CASE WHEN ok THEN v1 ELSE -1 END AS team_1_winner_odds,
       CASE WHEN ok THEN v2 ELSE -1 END AS team_2_winner_odds,
       CASE WHEN ok AND bet_type = 'three-way' THEN vd ELSE -1 END AS draw_odds
FROM voided"""
GGBET_MONTH_DAY_TIMES = r"""SELECT snapshot_id, CAST(record_no AS INTEGER) AS record_no,
       coalesce(CASE WHEN mo > 0 AND NOT (mo = 2 AND d = 29) AND hh < 24 AND mi < 60 THEN
           CAST(epoch(try_strptime(printf('%04d-%02d-%02d %02d:%02d', 2019, mo, d, hh, mi),
                                   '%Y-%m-%d %H:%M')) AS BIGINT) END, -1) AS match_time
FROM (SELECT *,
        list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                      upper(regexp_extract(dt, '^([A-Za-z]{3}) (\d{1,2})$', 1))) AS mo,
        TRY_CAST(regexp_extract(dt, '^([A-Za-z]{3}) (\d{1,2})$', 2) AS INTEGER) AS d,
        TRY_CAST(regexp_extract(r[c], '^(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) AS hh,
        TRY_CAST(regexp_extract(r[c], '^(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) AS mi
      FROM (SELECT *, CASE WHEN c < len(r) THEN r[c + 1] END AS dt FROM cut))"""
# Side markets of governed records, tokens '_', 'LIVE', '' and '-' left out.
GGBET_SIDE_MARKETS = r"""SELECT snapshot_id, tournament_name, time, date, contestants, after[1:2] AS winner_odds,
       after[3] AS handicap_type, after[4:7] AS handicap_odds, after[8:][1] AS map_type,
       after[8:][4] AS map_total, after[8:][5] AS map_over_odds, after[8:][6] AS map_under_odds
FROM (
  SELECT *,
         CASE WHEN total_first THEN rest[1:coalesce(ni, len(rest) + 1) - 1] ELSE rest[1:wi - 1] END
           AS contestants,
         CASE WHEN total_first THEN rest[coalesce(ni + 2, len(rest) + 1):] ELSE rest[wi + 1:] END
           AS after
  FROM (
    SELECT *, list_contains(rest[1:wi - 1], 'Total') AS total_first
    FROM (
      SELECT *,
             list_filter(range(1, len(rest) + 1), lambda j: contains(rest[j], 'WINNER'))[1] AS wi,
             list_filter(range(1, len(rest) + 1),
                         lambda j: regexp_full_match(regexp_replace(rest[j], '\s', '', 'g'),
                                                     '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))[1] AS ni
      FROM (
        SELECT snapshot_id, tournament_name, s[ti] AS time, s[ti + 1] AS date, s[ti + 2:] AS rest
        FROM (
          SELECT *, list_filter(range(1, len(s) + 1), lambda j: contains(s[j], ':'))[1] AS ti
          FROM (SELECT snapshot_id, tournament_name,
                       list_filter(r, lambda x: NOT list_contains(['_', 'LIVE', '', '-'], x)) AS s
                FROM governed WHERE tournament_name IS NOT NULL)
        ) WHERE ti IS NOT NULL
      )
    ) WHERE wi IS NOT NULL
  )
) WHERE date IS NOT NULL AND date <> 'TODAY' AND len(after[8:]) >= 6"""
RIVALRY_DAYS = """SELECT snapshot_id, CAST(a + i - 1 AS INTEGER) AS pos, t[i] AS token, day FROM dated"""
RIVALRY_ANCHORS = """SELECT snapshot_id, pos, tm AS time, tournament, format, team_1, p1 AS odds_1,
       p2 AS odds_2, team_2, day FROM anchors"""
RIVALRY_RELATIVE_TIMES = """SELECT snapshot_id, pos,
       coalesce(CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 THEN
           CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + hh * 3600 + mi * 60
           + CAST(second(captured_at AT TIME ZONE 'UTC') AS BIGINT) END, -1) AS match_time
FROM fields"""


EGB_RECORDS = "SELECT snapshot_id, CAST(k - 1 AS INTEGER) AS record_no, r AS tokens FROM rows"
EGB_FIELDS = """SELECT snapshot_id, CAST(k - 1 AS INTEGER) AS record_no, dt AS date, tm AS time,
       tournament, team_1, p1 AS odds_1, team_2, p2 AS odds_2 FROM fields"""
EGB_PRICES = r"""SELECT snapshot_id, CAST(k - 1 AS INTEGER) AS record_no,
       CASE WHEN regexp_full_match(regexp_replace(p1, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(p1, '\s', '', 'g') AS DOUBLE) END AS odds_1,
       CASE WHEN regexp_full_match(regexp_replace(p2, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(p2, '\s', '', 'g') AS DOUBLE) END AS odds_2
FROM fields"""
EGB_DAY_MONTH_TIMES = """SELECT snapshot_id, CAST(k - 1 AS INTEGER) AS record_no,
       coalesce(CASE WHEN NOT (mo = 2 AND d = 29) AND hh < 24 AND mi < 60 THEN
           CAST(epoch(try_strptime(printf('%04d-%02d-%02d %02d:%02d', y, mo, d, hh, mi),
                                   '%Y-%m-%d %H:%M')) AS BIGINT) END, -1) AS match_time
FROM fields"""
# Lines 6 to 215 of each egb page cut into consecutive groups of seven.
EGB_FIXED_WIDTH = """WITH span AS (
  SELECT snapshot_id, string_split(text, chr(10))[7:216] AS t
  FROM snapshots WHERE feed = 'egb' AND text IS NOT NULL
), groups AS (
  SELECT snapshot_id, t, unnest(range(0, len(t) // 7)) AS g FROM span
)
SELECT snapshot_id, CAST(g AS INTEGER) AS record_no, t[g * 7 + 1:g * 7 + 7] AS tokens FROM groups"""


# Match time in the year ``y`` (29 February never parses, as in the historical parser).
FIXED_YEAR_TIME = """coalesce(CASE WHEN mo > 0 AND NOT (mo = 2 AND d = 29) AND hh < 24 AND mi < 60 THEN
           CAST(epoch(try_strptime(printf('%04d-%02d-%02d %02d:%02d', y, mo, d, hh, mi),
                                   '%Y-%m-%d %H:%M')) AS BIGINT) END, -1)"""

# Match time in whichever of y + 1, y, y - 1 lies closest to the capture; ties
# go to the later year; a date that no candidate year has gives -1.
NEAREST_YEAR_TIME = """coalesce((
  SELECT c FROM (VALUES
    (CAST(epoch(try_strptime(printf('%04d-%02d-%02d %02d:%02d', y + 1, mo, d, hh, mi),
                             '%Y-%m-%d %H:%M')) AS BIGINT), 0),
    (CAST(epoch(try_strptime(printf('%04d-%02d-%02d %02d:%02d', y, mo, d, hh, mi),
                             '%Y-%m-%d %H:%M')) AS BIGINT), 1),
    (CAST(epoch(try_strptime(printf('%04d-%02d-%02d %02d:%02d', y - 1, mo, d, hh, mi),
                             '%Y-%m-%d %H:%M')) AS BIGINT), 2)) AS v(c, o)
  WHERE c IS NOT NULL
  ORDER BY abs(c * 1000000 - epoch_us(captured_at)), o LIMIT 1), -1)"""

CAPTURE_YEAR = "year(captured_at AT TIME ZONE 'UTC')"
CAPTURE_SECONDS = "CAST(second(captured_at AT TIME ZONE 'UTC') AS BIGINT)"


def _egb_sql(records_upto: str = "len(b) - 1", match_time: str = FIXED_YEAR_TIME) -> str:
    return (_sql("plans/egb_odds.sql").replace("{records_upto}", records_upto)
            .replace("{match_time}", match_time))


def _ggbet_sql(year: str = "2019", match_time: str = FIXED_YEAR_TIME, team_2_at: int = 3,
               draw_at: int = 4) -> str:
    return (_sql("plans/ggbet_odds.sql").replace("{year}", year)
            .replace("{match_time}", match_time).replace("{team_2_at}", str(team_2_at))
            .replace("{draw_at}", str(draw_at)))


def _rivalry_sql(seconds: str = CAPTURE_SECONDS, long_dates: str = "FALSE") -> str:
    return (_sql("plans/rivalry_odds.sql").replace("{seconds}", seconds)
            .replace("{long_dates}", long_dates))


def _stages_of(sql: str) -> str:
    return sql.split("\n-- result\n")[0]


def _egb(select: str) -> str:
    return _stages_of(_egb_sql()) + "\n" + select


def _ggbet(select: str) -> str:
    return _stages_of(_ggbet_sql()) + "\n" + select


def _rivalry(select: str) -> str:
    return _stages_of(_rivalry_sql()) + "\n" + select


RIVALRY_LONG_DATES = """SELECT snapshot_id, CAST(a + i - 1 AS INTEGER) AS pos, t[i] AS token,
       long_date AS label_date FROM labelled WHERE long_date IS NOT NULL"""


_BACKFILL = "page_offset >= 19300 AND page_offset < 48000 AND (page_offset - 19300) % 100 = 0"

ORACLES: dict[str, str] = {
    "explode_lines": _sql("operators/explode_lines.sql"),
    "trim_lines_after": _sql("operators/trim_lines_after.sql"),
    "trim_lines_between": _sql("operators/trim_lines_between.sql"),
    "fingerprint_rows": _sql("operators/fingerprint_rows.sql"),
    "parse_results": _sql("operators/parse_results.sql"),
    "resolve_match_time_heading": _sql("operators/resolve_match_time_heading.sql"),
    "match_results": _keyed("TRUE"),
    "upsert_results": _merged(_keyed("TRUE")),
    "scheduled_results": _merged(_keyed("page_offset = 100")),
    "backfill_results": _merged(_keyed(_BACKFILL)),
    "backfill_missing_pages": _sql("plans/backfill_missing_pages.sql"),
    "read_snapshots": _sql("sources/read_snapshots.sql"),
    "egb_odds": _egb_sql(),
    "egb_odds_keep_last": _egb_sql(records_upto="len(b)"),
    "egb_odds_nearest_year": _egb_sql(match_time=NEAREST_YEAR_TIME),
    "rivalry_odds": _rivalry_sql(),
    "rivalry_odds_zero_seconds": _rivalry_sql(seconds="0"),
    "rivalry_odds_absolute_dates": _rivalry_sql(long_dates="TRUE"),
    "resolve_match_time_long_date": _rivalry(RIVALRY_LONG_DATES),
    "ggbet_odds": _ggbet_sql(),
    "ggbet_odds_capture_year": _ggbet_sql(year=CAPTURE_YEAR),
    "ggbet_odds_nearest_year": _ggbet_sql(year=CAPTURE_YEAR, match_time=NEAREST_YEAR_TIME),
    "ggbet_odds_draw_second": _ggbet_sql(team_2_at=4, draw_at=3),
    "segment_by_anchor": _egb(EGB_RECORDS),
    "records_to_columns": _egb(EGB_FIELDS),
    "coerce_prices": _egb(EGB_PRICES),
    "resolve_match_time_day_month": _egb(EGB_DAY_MONTH_TIMES),
    "segment_fixed_width": EGB_FIXED_WIDTH,
    "segment_by_terminator": _ggbet(GGBET_RECORDS),
    "detect_group_headers": _ggbet(GGBET_HEADINGS),
    "classify_markets": _ggbet(GGBET_MARKETS),
    "fill_group_header": _ggbet(GGBET_GOVERNED),
    "extract_market_prices": _ggbet(GGBET_MARKET_PRICES),
    "resolve_match_time_month_day": _ggbet(GGBET_MONTH_DAY_TIMES),
    "side_markets": _ggbet(GGBET_SIDE_MARKETS),
    "fill_day_label": _rivalry(RIVALRY_DAYS),
    "gather_around_anchor": _rivalry(RIVALRY_ANCHORS),
    "resolve_match_time_relative": _rivalry(RIVALRY_RELATIVE_TIMES),
}
