SELECT * FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM session_log l WHERE l.kind = 'logout' AND l.token = s.token)
