-- All captures of the egb feed, unchanged.
SELECT snapshot_id, feed, url, captured_at AT TIME ZONE 'UTC' AS captured_at, html, text
FROM snapshots WHERE feed = 'egb'
