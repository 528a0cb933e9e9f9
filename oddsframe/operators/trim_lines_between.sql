-- rivalry page lines strictly between the title line and the footer line.
WITH lines AS (
  SELECT snapshot_id, CAST(i - 1 AS INTEGER) AS pos, token
  FROM (
    SELECT snapshot_id,
           unnest(string_split(text, chr(10))) AS token,
           generate_subscripts(string_split(text, chr(10)), 1) AS i
    FROM snapshots
    WHERE text IS NOT NULL AND feed = 'rivalry'
  )
), marks AS (
  SELECT snapshot_id,
         min(pos) FILTER (WHERE token = 'Counter Strike Betting - Bet on Counter Strike Matches') AS a,
         min(pos) FILTER (WHERE token = 'CONNECT WITH US:') AS b
  FROM lines GROUP BY snapshot_id
)
SELECT l.snapshot_id, l.pos, l.token
FROM lines l JOIN marks USING (snapshot_id)
WHERE l.pos > marks.a AND l.pos < marks.b
