-- Valid five-line result items split into their fields; copies count once.
WITH items AS (
  SELECT DISTINCT snapshot_id, pos, text
  FROM elements
  WHERE selector = 'result' AND text IS NOT NULL AND text <> ''
), split AS (
  SELECT snapshot_id, pos, string_split(text, chr(10)) AS l FROM items
)
SELECT snapshot_id, pos, l[1] AS team_1, l[3] AS team_2,
       TRY_CAST(regexp_extract(l[2], '^(\d+) - (\d+)$', 1) AS INTEGER) AS team_1_score,
       TRY_CAST(regexp_extract(l[2], '^(\d+) - (\d+)$', 2) AS INTEGER) AS team_2_score,
       l[4] AS tournament, l[5] AS matchtype
FROM split
WHERE len(l) = 5 AND regexp_full_match(l[2], '(\d+) - (\d+)')
  AND TRY_CAST(regexp_extract(l[2], '^(\d+) - (\d+)$', 1) AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_extract(l[2], '^(\d+) - (\d+)$', 2) AS INTEGER) IS NOT NULL
