SELECT s.id AS session_id, token, user_id, username,
       created_at AS user_created_at, updated_at AS user_updated_at
FROM sessions s JOIN users u ON u.id = s.user_id
WHERE token IS NOT NULL
