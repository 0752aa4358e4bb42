-- Each signup request with its outcome and, if accepted, the new user's id and time.
WITH checked AS (
    SELECT seq, ts, username, lower(strip_accents(rtrim(username, ' '))) AS name_key,
           CASE WHEN malformed THEN 'malformed'
                WHEN username IS NULL THEN 'missing_value'
                WHEN length(username) > 50 THEN 'too_long' END AS reason
    FROM {{forms}} WHERE method = 'POST' AND path = '/auth/signup'
), judged AS (
    SELECT *,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN name_key IN (SELECT lower(strip_accents(rtrim(username, ' '))) FROM users)
                  OR seq > min(seq) OVER (PARTITION BY name_key, reason) THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM checked
), inserted AS (
    SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id,
           date_trunc('second', ts) AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT seq, username, outcome, id, created_at FROM judged LEFT JOIN inserted USING (seq)
