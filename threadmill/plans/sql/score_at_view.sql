-- A vote shows from its arrival, or from the start if it is stored, until the next one beats it.
WITH winners AS (
    SELECT * FROM {{vote_events}}
    QUALIFY is_stored
         OR coalesce(seq > max(seq) FILTER (is_stored) OVER (PARTITION BY user_id, post_id), true)
), shown AS (
    SELECT post_id, vote_direction, if(is_stored, NULL, seq) AS since,
           lead(seq) OVER (PARTITION BY user_id, post_id ORDER BY seq) AS replaced_at
    FROM winners
), seen AS (
    SELECT r.seq, r.viewed_post_id AS post_id,
           if(coalesce(since < r.seq, true) AND coalesce(r.seq <= replaced_at, true),
              vote_direction, NULL) AS direction
    FROM {{requests}} r LEFT JOIN shown ON shown.post_id = r.viewed_post_id
    WHERE r.viewed_post_id IN (SELECT id FROM {{post_views}})
)
SELECT seq, post_id, coalesce(sum(direction), 0)::BIGINT AS vote_score,
       count(*) FILTER (direction = 1) AS num_upvotes,
       count(*) FILTER (direction = -1) AS num_downvotes
FROM seen
GROUP BY seq, post_id
