WITH checked AS (
    SELECT DISTINCT seq, token, user_id,
           CASE WHEN length(token) > 50 THEN 'too_long'
                WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
                    THEN 'unknown_parent' END AS reason
    FROM session_log WHERE kind = 'login'
), judged AS (
    SELECT seq, token, user_id,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN token IN (SELECT token FROM sessions)
                  OR seq > min(seq) OVER (PARTITION BY token, reason) THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM checked
)
SELECT *, CASE WHEN outcome = 'accepted'
               THEN (SELECT coalesce(max(id), 0) FROM sessions)
                    + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS id
FROM judged
