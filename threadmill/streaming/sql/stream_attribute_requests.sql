SELECT user_id, count(*) AS request_count, count(*) FILTER (method = 'POST') AS write_count,
       min(seq) AS first_seq, max(seq) AS last_seq, max_by(path, seq) AS last_path
FROM {{requests}} JOIN {{senders}} USING (seq)
GROUP BY user_id
