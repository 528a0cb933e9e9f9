-- ggbet page lines after the first line equal to RESULTS.
WITH lines AS (
  SELECT snapshot_id, CAST(i - 1 AS INTEGER) AS pos, token
  FROM (
    SELECT snapshot_id,
           unnest(string_split(text, chr(10))) AS token,
           generate_subscripts(string_split(text, chr(10)), 1) AS i
    FROM snapshots
    WHERE text IS NOT NULL AND feed = 'ggbet'
  )
), marks AS (
  SELECT snapshot_id, min(pos) AS m FROM lines WHERE token = 'RESULTS' GROUP BY snapshot_id
)
SELECT l.snapshot_id, l.pos, l.token
FROM lines l JOIN marks USING (snapshot_id)
WHERE l.pos > marks.m
