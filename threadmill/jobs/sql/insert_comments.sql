WITH judged AS (
    SELECT DISTINCT seq, ts, user_id, post_id, text,
           CASE WHEN length(text) > 10000 THEN 'too_long'
                WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
                  OR post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM posts)
                    THEN 'unknown_parent'
                ELSE 'accepted' END AS outcome
    FROM submissions WHERE kind = 'comment'
), inserted AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM post_comments)
               + row_number() OVER (ORDER BY seq) AS id,
           coalesce(date_trunc('second', ts), TIMESTAMP '2024-07-15') AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT * EXCLUDE (ts), created_at AS updated_at FROM judged LEFT JOIN inserted USING (seq)
