WITH dated AS (
    SELECT *, DATE '2024-07-01' + unnest(range(14))::INT AS day FROM {{vote_events}}
), winners AS (
    SELECT day, post_id, last(vote_direction ORDER BY seq, is_stored) AS direction
    FROM dated WHERE is_stored OR ts::DATE <= day
    GROUP BY day, user_id, post_id
), listed AS (
    SELECT day, post_id, coalesce(sum(direction), 0)::BIGINT AS vote_score,
           row_number() OVER (PARTITION BY day
                              ORDER BY coalesce(sum(direction), 0) DESC, post_id DESC)::INT AS rank
    FROM (SELECT id AS post_id, DATE '2024-07-01' + unnest(range(14))::INT AS day
          FROM {{post_views}})
    LEFT JOIN winners USING (day, post_id)
    GROUP BY day, post_id
    QUALIFY rank <= 25
)
SELECT today.day, today.rank, today.post_id, today.vote_score, earlier.rank AS previous_rank
FROM listed today
LEFT JOIN listed earlier ON earlier.post_id = today.post_id AND earlier.day = today.day - 1
