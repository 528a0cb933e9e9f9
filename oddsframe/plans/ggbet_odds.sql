-- ggbet odds: lines after the first 'RESULTS' cut into records that end after an
-- Over/Under pair; headings (one distinct non-stop token before the record's
-- clock) govern the records after them; teams around the first 'X', prices at
-- offsets set by the governing market (the three-way board order is a parameter);
-- the match time rule places mo-d hh:mi in a year, starting from the year y.
WITH pages AS (
  SELECT snapshot_id, captured_at, string_split(text, chr(10)) AS all_lines
  FROM snapshots
  WHERE feed = 'ggbet' AND text IS NOT NULL
), kept AS (
  SELECT snapshot_id, captured_at, all_lines[m + 1:] AS t
  FROM (SELECT *, coalesce(list_position(all_lines, 'RESULTS'), 0) AS m FROM pages)
  WHERE m > 0
), lines AS (
  SELECT snapshot_id, captured_at, t, unnest(range(1, len(t) + 1)) AS i FROM kept
), flagged AS (
  SELECT snapshot_id, captured_at, i, t[i] AS tok,
         regexp_full_match(regexp_replace(t[i], '\s', '', 'g'),
                           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS num,
         (i > 1 AND t[i] = 'Under' AND t[i - 1] = 'Over') AS term
  FROM lines
), words AS (
  SELECT snapshot_id, i,
         lag(term) OVER (PARTITION BY snapshot_id ORDER BY i) AS prev_term
  FROM flagged WHERE NOT num
), starts AS (
  SELECT f.*, (f.i = 1 OR coalesce(w.prev_term, false)) AS is_start
  FROM flagged f LEFT JOIN words w USING (snapshot_id, i)
), numbered AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
              OVER (PARTITION BY snapshot_id ORDER BY i
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS record_no
  FROM starts
), records AS (
  SELECT snapshot_id, any_value(captured_at) AS captured_at, record_no,
         list(tok ORDER BY i) AS r
  FROM numbered WHERE NOT term
  GROUP BY snapshot_id, record_no
), cut AS (
  SELECT *,
         coalesce(list_filter(range(1, len(r) + 1),
                              lambda j: regexp_full_match(r[j], '\d{1,2}:\d{1,2}'))[1],
                  list_filter(range(1, len(r) + 1), lambda j: contains(r[j], 'TODAY'))[1],
                  len(r)) AS c
  FROM records
), described AS (
  SELECT *,
         list_filter(list_distinct(r[1:c - 1]),
                     lambda x: NOT list_contains(['_', 'LIVE', '', '-', 'STREAM', 'TODAY'], x)
                               AND NOT regexp_full_match(x, '[0-9]|[1-9][0-9]')) AS cands,
         CASE WHEN contains(array_to_string(r, ''), '1X2') THEN 'three-way'
              WHEN list_contains(r, 'WINNER') THEN 'winner' ELSE 'NA' END AS own_type
  FROM cut
), headed AS (
  SELECT *, (len(cands) = 1 AND cands[1] <> 'NA') AS is_heading FROM described
), governed AS (
  SELECT *,
         last_value(CASE WHEN is_heading THEN cands[1] END IGNORE NULLS)
           OVER (PARTITION BY snapshot_id ORDER BY record_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tournament_name,
         last_value(CASE WHEN is_heading THEN own_type END IGNORE NULLS)
           OVER (PARTITION BY snapshot_id ORDER BY record_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bet_type
  FROM headed
), anchored AS (
  SELECT *,
         list_position(r, 'X') AS x1,
         list_filter(range(1, len(r) + 1), lambda j: r[j] = 'X')[2] AS x2,
         list_position(r, 'WINNER') AS w
  FROM governed WHERE tournament_name IS NOT NULL
), priced AS (
  SELECT *, r[x1 - 1] AS team_1, r[x1 + 1] AS team_2,
         CASE WHEN bet_type = 'three-way' THEN r[coalesce(x2, x1) + 2]
              WHEN bet_type = 'winner' AND w > 0 THEN r[w + 1]
              WHEN bet_type = 'winner' THEN r[x1 + 2] END AS p1,
         CASE WHEN bet_type = 'three-way' THEN r[coalesce(x2, x1) + {team_2_at}]
              WHEN bet_type = 'winner' AND w > 0 THEN r[w + 2]
              WHEN bet_type = 'winner' THEN r[x1 + 3] END AS p2,
         CASE WHEN bet_type = 'three-way' THEN r[coalesce(x2, x1) + {draw_at}] END AS pd,
         r[c] AS tm, CASE WHEN c < len(r) THEN r[c + 1] END AS dt
  FROM anchored WHERE x1 >= 2 AND x1 + 1 <= len(r)
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(p1, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN CAST(regexp_replace(p1, '\s', '', 'g') AS DOUBLE) END AS v1,
         CASE WHEN regexp_full_match(regexp_replace(p2, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN CAST(regexp_replace(p2, '\s', '', 'g') AS DOUBLE) END AS v2,
         CASE WHEN regexp_full_match(regexp_replace(pd, '\s', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              THEN CAST(regexp_replace(pd, '\s', '', 'g') AS DOUBLE) END AS vd,
         list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                       upper(regexp_extract(dt, '^([A-Za-z]{3}) (\d{1,2})$', 1))) AS mo,
         TRY_CAST(regexp_extract(dt, '^([A-Za-z]{3}) (\d{1,2})$', 2) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(tm, '^(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) AS hh,
         TRY_CAST(regexp_extract(tm, '^(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) AS mi,
         {year} AS y
  FROM priced
), voided AS (
  SELECT *, (v1 IS NOT NULL AND v2 IS NOT NULL AND (bet_type <> 'three-way' OR vd IS NOT NULL)
             AND bet_type <> 'NA') AS ok
  FROM parsed
)
-- result
SELECT snapshot_id, team_1, team_2,
       CASE WHEN ok THEN v1 ELSE -1 END AS team_1_winner_odds,
       CASE WHEN ok THEN v2 ELSE -1 END AS team_2_winner_odds,
       CASE WHEN ok AND bet_type = 'three-way' THEN vd ELSE -1 END AS draw_odds,
       bet_type, CAST(epoch(captured_at) AS BIGINT) AS scrape_time,
       {match_time} AS match_time,
       tournament_name, 'ggbet' AS source
FROM voided
