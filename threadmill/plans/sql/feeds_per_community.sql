WITH ranked AS (
    SELECT *,
           row_number() OVER (community ORDER BY created_at DESC, id DESC) AS "new",
           row_number() OVER (community ORDER BY vote_score DESC, id DESC) AS top,
           row_number() OVER (community ORDER BY hot_score DESC, id DESC) AS hot,
           row_number() OVER (community ORDER BY created_at, vote_score DESC, id DESC)
               AS hot_literal
    FROM {{post_views}}
    WINDOW community AS (PARTITION BY community_id)
)
SELECT community_id, sort_method, rank::INT AS rank, id AS post_id, created_at,
       vote_score, num_upvotes, num_downvotes, hot_score
FROM ranked UNPIVOT (rank FOR sort_method IN ("new", top, hot, hot_literal))
WHERE rank <= 25
