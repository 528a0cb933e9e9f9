-- Date headings ('Results for August 14th 2019') as UTC midnight epoch seconds.
WITH h AS (
  SELECT snapshot_id, pos, text,
         regexp_replace(substr(text, 13), '(\d)(st|nd|rd|th)', '\1', 'g') AS rest
  FROM elements
  WHERE selector = 'standard-headline'
), parts AS (
  SELECT *,
         regexp_extract(rest, '^(\S+)\s+(\d{1,2})\s+(\d{4})$', 1) AS word,
         TRY_CAST(regexp_extract(rest, '^(\S+)\s+(\d{1,2})\s+(\d{4})$', 2) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(rest, '^(\S+)\s+(\d{1,2})\s+(\d{4})$', 3) AS INTEGER) AS y
  FROM h
), months AS (
  SELECT *, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                          upper(left(word, 3))) AS m
  FROM parts
)
SELECT snapshot_id, pos, text,
       CASE WHEN text IS NOT NULL AND length(text) >= 8 AND text <> 'Featured results'
                 AND length(word) >= 3 AND m > 0 AND d IS NOT NULL AND y IS NOT NULL
            THEN CAST(epoch(try_strptime(printf('%04d-%02d-%02d', y, m, d), '%Y-%m-%d')) AS BIGINT)
       END AS heading_time
FROM months
