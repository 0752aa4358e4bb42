WITH judged AS (
    SELECT *,
           CASE WHEN malformed THEN 'malformed'
                WHEN user_id IS NULL THEN 'unauthorized'
                WHEN length(text) > 10000 THEN 'too_long'
                WHEN post_id IS NULL OR post_number IN (SELECT id FROM posts) THEN 'accepted'
                ELSE 'unknown_parent' END AS outcome
    FROM {{forms}} LEFT JOIN {{senders}} USING (seq)
    WHERE method = 'POST' AND path = '/createComment'
), inserted AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM post_comments)
               + row_number() OVER (ORDER BY seq) AS id,
           post_number AS post_id, text, date_trunc('second', ts) AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT seq, user_id, outcome, i.* EXCLUDE (seq) FROM judged LEFT JOIN inserted i USING (seq)
