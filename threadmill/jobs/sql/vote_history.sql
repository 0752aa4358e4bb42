WITH events AS (
    SELECT * FROM {{vote_events}}
    QUALIFY is_stored
         OR coalesce(seq > max(seq) FILTER (is_stored) OVER (PARTITION BY user_id, post_id), true)
), openings AS (
    SELECT * FROM events
    WINDOW vote AS (PARTITION BY user_id, post_id ORDER BY seq)
    QUALIFY row_number() OVER vote = 1
         OR vote_direction IS DISTINCT FROM lag(vote_direction) OVER vote
)
SELECT user_id, post_id, (row_number() OVER vote)::INT AS version, vote_direction, seq AS from_seq,
       lead(seq) OVER vote AS to_seq, ts AS changed_at
FROM openings
WINDOW vote AS (PARTITION BY user_id, post_id ORDER BY seq)
