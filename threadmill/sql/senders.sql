-- The user behind each request that has one.
SELECT r.seq, s.user_id
FROM {{requests}} r JOIN {{session_spans}} s USING (token)
WHERE coalesce(r.seq > s.opened_seq, true) AND coalesce(r.seq <= s.closed_seq, true)
  AND s.user_id IN (SELECT id FROM users)
