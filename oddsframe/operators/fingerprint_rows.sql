-- MD5 content key of every non-empty result item, copies included.
SELECT snapshot_id, pos, text, md5(text) AS hash_id
FROM elements
WHERE selector = 'result' AND text IS NOT NULL AND text <> ''
