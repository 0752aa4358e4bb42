-- Each submitted post with its outcome and, if accepted, its id and times.
WITH judged AS (
    SELECT DISTINCT seq, ts, user_id, community_id, title, url,
           CASE WHEN community_id IS NULL OR community_id = 0 THEN 'missing_community'
                WHEN length(title) > 300 OR length(url) > 2000 THEN 'too_long'
                WHEN community_id NOT IN (SELECT id FROM communities)
                  OR user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
                    THEN 'unknown_parent'
                ELSE 'accepted' END AS outcome
    FROM submissions WHERE kind = 'post'
), inserted AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM posts) + row_number() OVER (ORDER BY seq) AS id,
           coalesce(date_trunc('second', ts), TIMESTAMP '2024-07-15') AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT * EXCLUDE (ts), created_at AS updated_at FROM judged LEFT JOIN inserted USING (seq)
