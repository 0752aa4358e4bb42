SELECT seq, method, path,
       CASE WHEN r.token IS NULL THEN 'no_token' WHEN u.id IS NULL THEN 'no_session'
            ELSE 'allowed' END AS outcome,
       u.id AS user_id
FROM {{requests}} r LEFT JOIN sessions s ON s.token = r.token LEFT JOIN users u ON u.id = s.user_id
WHERE method = 'POST' AND path IN ('/vote', '/createPost', '/createComment')
   OR method = 'GET' AND path = '/createPost'
