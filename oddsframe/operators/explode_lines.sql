-- Every line of every page with text, numbered from zero.
SELECT snapshot_id, CAST(i - 1 AS INTEGER) AS pos, token
FROM (
  SELECT snapshot_id,
         unnest(string_split(text, chr(10))) AS token,
         generate_subscripts(string_split(text, chr(10)), 1) AS i
  FROM snapshots
  WHERE text IS NOT NULL
)
