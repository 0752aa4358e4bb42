-- Every session that was ever live: the first login on a token since its last logout.
WITH events AS (
    SELECT token, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, 'login' AS kind, user_id
    FROM sessions WHERE token IS NOT NULL
    UNION
    SELECT token, seq, ts, kind, user_id FROM session_log
    WHERE kind = 'logout'
       OR kind = 'login' AND length(token) <= 50
          AND (user_id IS NULL OR user_id IN (SELECT id FROM users))
), stretches AS (
    SELECT *, count(*) FILTER (kind = 'logout')
                  OVER (PARTITION BY token ORDER BY seq NULLS FIRST) AS logouts
    FROM events
), opened AS (
    SELECT * FROM stretches WHERE kind = 'login'
    QUALIFY row_number() OVER (PARTITION BY token, logouts ORDER BY seq NULLS FIRST) = 1
)
SELECT o.token, row_number() OVER (PARTITION BY o.token ORDER BY o.logouts)::INT AS session_number,
       o.user_id, o.seq AS opened_seq, o.ts AS opened_at, c.seq AS closed_seq, c.ts AS closed_at
FROM opened o
LEFT JOIN stretches c ON c.token = o.token AND c.kind = 'logout' AND c.logouts = o.logouts + 1
