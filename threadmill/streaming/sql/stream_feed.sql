WITH scored AS (
    SELECT p.id AS post_id, coalesce(sum(vote_direction), 0)::BIGINT AS vote_score,
           count(*) FILTER (vote_direction = 1) AS num_upvotes,
           count(*) FILTER (vote_direction = -1) AS num_downvotes,
           greatest(date_sub('second', p.created_at, TIMESTAMP '2024-07-15'), 1) AS age
    FROM {{post_views}} p LEFT JOIN {{merged_votes}} v ON v.post_id = p.id
    GROUP BY p.id, p.created_at
)
SELECT 'top' AS sort_method,
       row_number() OVER (ORDER BY vote_score DESC, post_id DESC)::INT AS rank,
       * EXCLUDE (age)
FROM scored QUALIFY rank <= 25
UNION ALL
SELECT 'hot', row_number() OVER (ORDER BY vote_score / age DESC, post_id DESC)::INT AS rank,
       * EXCLUDE (age)
FROM scored QUALIFY rank <= 25
