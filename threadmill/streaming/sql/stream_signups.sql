SELECT *, NULL::BIGINT AS signup_seq FROM users
UNION ALL
SELECT id, username, created_at, created_at, seq FROM {{signups}} WHERE outcome = 'accepted'
