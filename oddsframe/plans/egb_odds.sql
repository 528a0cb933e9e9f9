-- egb winner odds: seven-line records after the six header lines; a record starts
-- at 'Live!' or one line before a clock; all records but each page's last, unless
-- the last is kept.
-- The match time rule places day mo-d, hh:mi in a year; y is the capture's year.
WITH pages AS (
  SELECT snapshot_id, captured_at, string_split(text, chr(10)) AS all_lines
  FROM snapshots
  WHERE feed = 'egb' AND text IS NOT NULL
), body AS (
  SELECT snapshot_id, captured_at, all_lines[7:] AS t
  FROM pages WHERE len(all_lines) > 6
), starts AS (
  SELECT *, list_filter(range(1, len(t) + 1),
                        lambda i: t[i] = 'Live!'
                                  OR (i < len(t) AND regexp_full_match(t[i + 1], '\d{1,2}:\d{1,2}'))) AS s
  FROM body
), bounds AS (
  SELECT *, CASE WHEN len(s) = 0 OR s[1] > 1 THEN list_prepend(1, s) ELSE s END AS b
  FROM starts
), recs AS (
  SELECT snapshot_id, captured_at, t, b, unnest(range(1, {records_upto} + 1)) AS k FROM bounds
), rows AS (
  SELECT snapshot_id, captured_at, k,
         t[b[k]:(CASE WHEN k < len(b) THEN b[k + 1] - 1 ELSE len(t) END)] AS r
  FROM recs
), fields AS (
  SELECT snapshot_id, captured_at, k, r[1] AS dt, r[2] AS tm, r[3] AS tournament,
         r[4] AS team_1, r[5] AS p1, r[6] AS team_2, r[7] AS p2,
         year(captured_at AT TIME ZONE 'UTC') AS y,
         TRY_CAST(regexp_extract(r[1], '^(\d{1,2})\.(\d{1,2})$', 1) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(r[1], '^(\d{1,2})\.(\d{1,2})$', 2) AS INTEGER) AS mo,
         TRY_CAST(regexp_extract(r[2], '^(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) AS hh,
         TRY_CAST(regexp_extract(r[2], '^(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) AS mi
  FROM rows WHERE len(r) = 7
)
-- result
SELECT snapshot_id, team_1, team_2,
       CASE WHEN regexp_full_match(regexp_replace(p1, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(p1, '\s', '', 'g') AS DOUBLE) ELSE -1 END AS team_1_winner_odds,
       CASE WHEN regexp_full_match(regexp_replace(p2, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(p2, '\s', '', 'g') AS DOUBLE) ELSE -1 END AS team_2_winner_odds,
       CAST(-1 AS DOUBLE) AS draw_odds, 'winner' AS bet_type,
       CAST(epoch(captured_at) AS BIGINT) AS scrape_time,
       {match_time} AS match_time,
       tournament AS tournament_name, 'egb' AS source
FROM fields
