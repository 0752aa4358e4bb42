WITH checked AS (
    SELECT DISTINCT seq, ts, username, lower(strip_accents(rtrim(username, ' '))) AS name_key,
           CASE WHEN username IS NULL THEN 'missing_value'
                WHEN length(username) > 50 THEN 'too_long' END AS reason
    FROM submissions WHERE kind = 'user'
), judged AS (
    SELECT seq, ts, username,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN name_key IN (SELECT lower(strip_accents(rtrim(username, ' '))) FROM users)
                  OR seq > min(seq) OVER (PARTITION BY name_key, reason) THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM checked
), inserted AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id,
           coalesce(date_trunc('second', ts), TIMESTAMP '2024-07-15') AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT * EXCLUDE (ts), created_at AS updated_at FROM judged LEFT JOIN inserted USING (seq)
