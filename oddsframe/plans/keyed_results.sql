-- Keyed, dated results of the chosen results pages: one row per
-- MD5 of the item text, the newest occurrence by (captured_at, snapshot_id, pos).
WITH pages AS (
  SELECT snapshot_id, captured_at,
         TRY_CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS INTEGER) AS page_offset
  FROM snapshots
  WHERE feed = 'hltv_results'
), chosen AS (
  SELECT snapshot_id, captured_at FROM pages WHERE {page_filter}
), h AS (
  SELECT e.snapshot_id, e.pos, e.text,
         regexp_replace(substr(e.text, 13), '(\d)(st|nd|rd|th)', '\1', 'g') AS rest
  FROM elements e JOIN chosen USING (snapshot_id)
  WHERE e.selector = 'standard-headline'
), parts AS (
  SELECT *,
         regexp_extract(rest, '^(\S+)\s+(\d{1,2})\s+(\d{4})$', 1) AS word,
         TRY_CAST(regexp_extract(rest, '^(\S+)\s+(\d{1,2})\s+(\d{4})$', 2) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(rest, '^(\S+)\s+(\d{1,2})\s+(\d{4})$', 3) AS INTEGER) AS y
  FROM h
), dated AS (
  SELECT DISTINCT snapshot_id, pos,
         CAST(epoch(try_strptime(printf('%04d-%02d-%02d', y,
              list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                            upper(left(word, 3))), d), '%Y-%m-%d')) AS BIGINT) AS t
  FROM parts
  WHERE text IS NOT NULL AND length(text) >= 8 AND text <> 'Featured results'
    AND length(word) >= 3 AND d IS NOT NULL AND y IS NOT NULL
    AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                      upper(left(word, 3))) > 0
), page_dates AS (
  SELECT snapshot_id, CAST(floor(sum(t) / count(*)) AS BIGINT) AS page_time
  FROM dated WHERE t IS NOT NULL GROUP BY snapshot_id
), items AS (
  SELECT DISTINCT e.snapshot_id, e.pos, e.text, c.captured_at, string_split(e.text, chr(10)) AS l
  FROM elements e JOIN chosen c USING (snapshot_id)
  WHERE e.selector = 'result' AND e.text IS NOT NULL AND e.text <> ''
), valid AS (
  SELECT i.*, p.page_time,
         TRY_CAST(regexp_extract(l[2], '^(\d+) - (\d+)$', 1) AS INTEGER) AS a,
         TRY_CAST(regexp_extract(l[2], '^(\d+) - (\d+)$', 2) AS INTEGER) AS b
  FROM items i JOIN page_dates p USING (snapshot_id)
  WHERE len(l) = 5 AND regexp_full_match(l[2], '(\d+) - (\d+)')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY md5(text)
                               ORDER BY captured_at DESC, snapshot_id DESC, pos DESC) AS rn
  FROM valid WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT md5(text) AS hash_id, l[1] AS team_1, l[3] AS team_2, a AS team_1_score,
       b AS team_2_score, l[4] AS tournament, l[5] AS matchtype, page_time AS match_time
FROM ranked WHERE rn = 1
