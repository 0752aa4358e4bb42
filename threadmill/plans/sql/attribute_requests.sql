SELECT seq, path, user_id, username
FROM {{requests}} LEFT JOIN {{senders}} USING (seq) LEFT JOIN users ON id = user_id
