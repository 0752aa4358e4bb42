SELECT token, user_id, opened_seq FROM {{session_spans}} WHERE closed_seq IS NULL
