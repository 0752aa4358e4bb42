WITH new_posts AS {{judged_posts}}, comments AS (
    SELECT DISTINCT s.seq, s.ts,
           CASE WHEN length(text) > 10000 THEN 'too_long'
                WHEN s.user_id IS NOT NULL AND s.user_id NOT IN (SELECT id FROM users)
                    THEN 'unknown_parent'
                WHEN post_id IS NULL OR post_id IN (SELECT id FROM posts) OR p.seq < s.seq
                    THEN 'accepted'
                ELSE 'unknown_parent' END AS outcome
    FROM submissions s LEFT JOIN new_posts p ON p.id = s.post_id
    WHERE kind = 'comment'
), inserted AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM post_comments)
               + row_number() OVER (ORDER BY seq) AS id,
           coalesce(date_trunc('second', ts), TIMESTAMP '2024-07-15') AS created_at
    FROM comments WHERE outcome = 'accepted'
)
SELECT seq, 'post' AS kind, outcome, id, created_at FROM new_posts
UNION ALL
SELECT seq, 'comment', outcome, id, created_at FROM comments LEFT JOIN inserted USING (seq)
