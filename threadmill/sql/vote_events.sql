-- Stored and validly logged votes together. The greatest (seq, is_stored) of a key wins.
SELECT user_id, post_id, vote_direction, seq, created_at, updated_at,
       updated_at AS ts, true AS is_stored
FROM votes
UNION ALL
SELECT user_id, post_id, vote_direction, seq, date_trunc('second', ts), date_trunc('second', ts),
       ts, false
FROM {{valid_votes}}
