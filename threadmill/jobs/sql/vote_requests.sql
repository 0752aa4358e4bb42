WITH events AS (
    SELECT *, true AS is_stored FROM votes
    UNION ALL
    SELECT user_id, post_number, direction, seq,
           date_trunc('second', ts), date_trunc('second', ts), false
    FROM {{forms}} JOIN {{senders}} USING (seq)
    WHERE method = 'POST' AND path = '/vote' AND direction IS NOT NULL
      AND post_number IN (SELECT id FROM posts)
)
SELECT user_id, post_id, last(vote_direction ORDER BY seq, is_stored) AS vote_direction,
       max(seq) AS seq, min(created_at) AS created_at, max(updated_at) AS updated_at
FROM events
GROUP BY user_id, post_id
