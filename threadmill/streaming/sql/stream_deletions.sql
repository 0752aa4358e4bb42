WITH gone AS {{deleted_users}}, kept_votes AS (
    SELECT * FROM votes WHERE user_id NOT IN (FROM gone)
)
SELECT p.id AS post_id, if(p.user_id IN (FROM gone), NULL, p.user_id) AS user_id, community_id,
       (SELECT count(*) FROM kept_votes v WHERE v.post_id = p.id) AS vote_count,
       (SELECT coalesce(sum(vote_direction), 0)::BIGINT FROM kept_votes v WHERE v.post_id = p.id)
           AS vote_score,
       (SELECT count(*) FROM post_comments c WHERE c.post_id = p.id) AS comment_count,
       (SELECT count(*) FROM post_comments c
        WHERE c.post_id = p.id AND (c.user_id IS NULL OR c.user_id IN (FROM gone)))
           AS authorless_comments
FROM posts p
WHERE p.id NOT IN (SELECT id FROM {{deleted_posts}})
