SELECT s.*, count(r.seq) FILTER (coalesce(r.seq > opened_seq, true)
                                 AND coalesce(r.seq <= closed_seq, true)) AS request_count
FROM {{session_spans}} s LEFT JOIN {{requests}} r ON r.token = s.token
GROUP BY ALL
