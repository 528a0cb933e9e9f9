-- Archive offsets of the backfill range with no captured results page.
SELECT CAST(r.range AS INTEGER) AS "offset"
FROM range(19300, 48000, 100) r
WHERE r.range NOT IN (
  SELECT TRY_CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS INTEGER)
  FROM snapshots
  WHERE feed = 'hltv_results'
    AND TRY_CAST(regexp_extract(url, '[?&]offset=([^&#]*)', 1) AS INTEGER) IS NOT NULL
)
