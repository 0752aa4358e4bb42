WITH judged AS (
    SELECT *,
           CASE WHEN malformed THEN 'malformed'
                WHEN user_id IS NULL THEN 'unauthorized'
                WHEN coalesce(community_id, '') = '' THEN 'missing_community'
                WHEN length(title) > 300 OR length(url) > 2000 THEN 'too_long'
                WHEN community_number IN (SELECT id FROM communities) THEN 'accepted'
                ELSE 'unknown_parent' END AS outcome
    FROM {{forms}} LEFT JOIN {{senders}} USING (seq)
    WHERE method = 'POST' AND path = '/createPost'
), inserted AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM posts) + row_number() OVER (ORDER BY seq) AS id,
           community_number AS community_id, title, url, date_trunc('second', ts) AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT seq, user_id, outcome, i.* EXCLUDE (seq) FROM judged LEFT JOIN inserted i USING (seq)
