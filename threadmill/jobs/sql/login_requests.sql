WITH logins AS (
    SELECT r.seq, malformed, min(u.id) AS user_id, min(l.token) AS token
    FROM {{forms}} r
    LEFT JOIN users u ON lower(strip_accents(rtrim(u.username, ' ')))
                       = lower(strip_accents(rtrim(r.username, ' ')))
    LEFT JOIN session_log l ON l.seq = r.seq AND l.kind = 'login'
    WHERE method = 'POST' AND path = '/auth/login'
    GROUP BY r.seq, malformed
), checked AS (
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN user_id IS NULL THEN 'unknown_user'
                   WHEN token IS NULL THEN 'wrong_password'
                   WHEN length(token) > 50 THEN 'too_long' END AS reason
    FROM logins
), judged AS (
    SELECT seq, user_id, token,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN token IN (SELECT token FROM sessions)
                  OR seq > min(seq) OVER (PARTITION BY token, reason) THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM checked
)
SELECT *, CASE WHEN outcome = 'accepted'
               THEN (SELECT coalesce(max(id), 0) FROM sessions)
                    + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS session_id
FROM judged
