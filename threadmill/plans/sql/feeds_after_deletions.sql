WITH earlier AS (
    SELECT community_id, id AS post_id, user_id, vote_score AS old_score,
           row_number() OVER (PARTITION BY community_id ORDER BY vote_score DESC, id DESC)::INT
               AS old_rank
    FROM {{post_views}}
), scores AS (
    SELECT post_id, sum(vote_direction)::BIGINT AS score
    FROM votes WHERE user_id NOT IN {{deleted_users}} GROUP BY post_id
)
SELECT community_id,
       row_number() OVER (PARTITION BY community_id
                          ORDER BY coalesce(score, 0) DESC, post_id DESC)::INT AS rank,
       post_id, coalesce(score, 0) AS vote_score, old_score, old_rank
FROM earlier LEFT JOIN scores USING (post_id)
WHERE user_id NOT IN {{deleted_users}} AND post_id NOT IN (SELECT id FROM {{deleted_posts}})
QUALIFY rank <= 25
