-- The stored results merged with keyed updates: new keys inserted, known
-- keys keep their stored fields and take the update's match_time.
WITH u AS ({updates})
SELECT coalesce(s.hash_id, u.hash_id) AS hash_id,
       CASE WHEN s.hash_id IS NOT NULL THEN s.team_1 ELSE u.team_1 END AS team_1,
       CASE WHEN s.hash_id IS NOT NULL THEN s.team_2 ELSE u.team_2 END AS team_2,
       CASE WHEN s.hash_id IS NOT NULL THEN s.team_1_score ELSE u.team_1_score END AS team_1_score,
       CASE WHEN s.hash_id IS NOT NULL THEN s.team_2_score ELSE u.team_2_score END AS team_2_score,
       CASE WHEN s.hash_id IS NOT NULL THEN s.tournament ELSE u.tournament END AS tournament,
       CASE WHEN s.hash_id IS NOT NULL THEN s.matchtype ELSE u.matchtype END AS matchtype,
       CASE WHEN u.hash_id IS NOT NULL THEN u.match_time ELSE s.match_time END AS match_time
FROM results_store s FULL OUTER JOIN u ON s.hash_id = u.hash_id
