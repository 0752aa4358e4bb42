SELECT * FROM (
    SELECT 'users' AS table_name, id::VARCHAR AS row_key, 'deleted' AS action, id AS user_id
    FROM users
    UNION ALL SELECT 'sessions', id::VARCHAR, 'deleted', user_id FROM sessions
    UNION ALL SELECT 'votes', user_id || ':' || post_id, 'deleted', user_id FROM votes
    UNION ALL SELECT 'posts', id::VARCHAR, 'set_null', user_id FROM posts
    UNION ALL SELECT 'post_comments', id::VARCHAR, 'set_null', user_id FROM post_comments
)
WHERE user_id IN {{deleted_users}}
