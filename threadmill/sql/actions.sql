-- Every post, comment and vote.
SELECT 'post' AS kind, user_id, id AS post_id, created_at FROM posts
UNION ALL SELECT 'comment', user_id, post_id, created_at FROM post_comments
UNION ALL SELECT 'vote', user_id, post_id, created_at FROM votes
