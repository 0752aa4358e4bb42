WITH fans AS (
    SELECT user_id, post_id, count(*) OVER (PARTITION BY post_id) AS total
    FROM votes WHERE vote_direction = 1 AND post_id IN (SELECT id FROM posts)
), pairs AS (
    SELECT a.post_id, b.post_id AS related_post_id, count(*) AS shared_fans,
           count(*) / (a.total + b.total - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.post_id <> b.post_id
    GROUP BY a.post_id, b.post_id, a.total, b.total HAVING count(*) >= 2
)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, related_post_id DESC)::INT
           AS rank,
       related_post_id, shared_fans, similarity
FROM pairs
QUALIFY rank <= 10
