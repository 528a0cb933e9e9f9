-- rivalry winner odds: lines strictly between the first title line and the first
-- footer line; one row per 'VS' with fields at fixed offsets, dated by the latest
-- 'Today' or 'Tomorrow' (and, when enabled, a long date label) before it; the
-- chosen seconds are added to the match minute.
WITH pages AS (
  SELECT snapshot_id, captured_at, string_split(text, chr(10)) AS all_lines
  FROM snapshots
  WHERE feed = 'rivalry' AND text IS NOT NULL
), marked AS (
  SELECT *,
         coalesce(list_position(all_lines, 'Counter Strike Betting - Bet on Counter Strike Matches'), 0) AS a,
         coalesce(list_position(all_lines, 'CONNECT WITH US:'), 0) AS b
  FROM pages
), kept AS (
  SELECT snapshot_id, captured_at, a, all_lines[a + 1:b - 1] AS t
  FROM marked WHERE a > 0 AND b > a + 1
), lines AS (
  SELECT snapshot_id, captured_at, a, t, unnest(range(1, len(t) + 1)) AS i FROM kept
), labelled AS (
  SELECT *,
         CAST(try_strptime(printf('%04d-%02d-%02d',
             TRY_CAST(regexp_extract(t[i], '^([A-Z][a-z]+) (\d{1,2})(st|nd|rd|th), (\d{4})$', 4) AS INTEGER),
             list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
                            'September', 'October', 'November', 'December'],
                           regexp_extract(t[i], '^([A-Z][a-z]+) (\d{1,2})(st|nd|rd|th), (\d{4})$', 1)),
             TRY_CAST(regexp_extract(t[i], '^([A-Z][a-z]+) (\d{1,2})(st|nd|rd|th), (\d{4})$', 2) AS INTEGER)),
           '%Y-%m-%d') AS DATE) AS long_date
  FROM lines
), dated AS (
  SELECT *,
         last_value(CASE WHEN t[i] = 'Today' THEN CAST(captured_at AT TIME ZONE 'UTC' AS DATE)
                         WHEN t[i] = 'Tomorrow' THEN CAST(captured_at AT TIME ZONE 'UTC' AS DATE) + 1
                         WHEN {long_dates} THEN long_date
                    END IGNORE NULLS)
           OVER (PARTITION BY snapshot_id ORDER BY i
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day
  FROM labelled
), anchors AS (
  SELECT snapshot_id, captured_at, day, CAST(a + i - 1 AS INTEGER) AS pos,
         t[i - 5] AS tm, t[i - 4] AS tournament, t[i - 3] AS format, t[i - 2] AS team_1, t[i - 1] AS p1,
         t[i + 1] AS p2, t[i + 2] AS team_2,
         left(t[i - 5], greatest(length(t[i - 5]) - 4, 0)) AS clock
  FROM dated
  WHERE t[i] = 'VS' AND i - 5 >= 1 AND i + 2 <= len(t) AND day IS NOT NULL
), fields AS (
  SELECT *,
         TRY_CAST(regexp_extract(clock, '^(\d+):(\d+)$', 1) AS BIGINT) AS hh,
         TRY_CAST(regexp_extract(clock, '^(\d+):(\d+)$', 2) AS BIGINT) AS mi
  FROM anchors
)
-- result
SELECT snapshot_id, team_1, team_2,
       CASE WHEN regexp_full_match(regexp_replace(p1, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(p1, '\s', '', 'g') AS DOUBLE) ELSE -1 END AS team_1_winner_odds,
       CASE WHEN regexp_full_match(regexp_replace(p2, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(regexp_replace(p2, '\s', '', 'g') AS DOUBLE) ELSE -1 END AS team_2_winner_odds,
       CAST(-1 AS DOUBLE) AS draw_odds, 'winner' AS bet_type,
       CAST(epoch(captured_at) AS BIGINT) AS scrape_time,
       coalesce(CASE WHEN hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 THEN
           CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + hh * 3600 + mi * 60 + {seconds} END,
           -1) AS match_time,
       tournament AS tournament_name, 'rivalry' AS source
FROM fields
