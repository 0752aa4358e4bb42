-- Every post with its vote counts, by joining first and grouping afterwards.
SELECT p.*,
       coalesce(sum(v.vote_direction), 0)::BIGINT AS vote_score,
       count(*) FILTER (v.vote_direction = 1) AS num_upvotes,
       count(*) FILTER (v.vote_direction = -1) AS num_downvotes
FROM posts p LEFT JOIN votes v ON v.post_id = p.id
GROUP BY ALL
