-- Each valid row of the vote log once.
SELECT DISTINCT seq, ts, user_id, post_id, try_cast(vote_direction AS TINYINT) AS vote_direction
FROM vote_log
WHERE regexp_full_match(vote_direction, ' *[+-]?0*[01] *')
  AND user_id IN (SELECT id FROM users) AND post_id IN (SELECT id FROM posts)
