SELECT post_id, count(*) AS comment_count, max(created_at) AS last_comment_at,
       list(id ORDER BY created_at DESC, id DESC)[:25] AS newest_comment_ids
FROM post_comments
WHERE user_id IN (SELECT id FROM users) AND post_id IN (SELECT id FROM posts)
GROUP BY post_id
