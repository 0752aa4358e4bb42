-- The votes table after the vote log.
SELECT user_id, post_id, last(vote_direction ORDER BY seq, is_stored) AS vote_direction,
       max(seq) AS seq, min(created_at) AS created_at, max(updated_at) AS updated_at
FROM {{vote_events}}
GROUP BY user_id, post_id
