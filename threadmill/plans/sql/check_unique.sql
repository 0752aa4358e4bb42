WITH names AS (
    SELECT 'user' AS kind, username AS name, id, NULL::BIGINT AS seq FROM users
    UNION SELECT 'community', name, id, NULL FROM communities
    UNION SELECT kind, if(kind = 'user', username, name), NULL, seq
          FROM submissions WHERE kind IN ('user', 'community')
)
SELECT seq, kind, name AS wanted_name, first_value(name) OVER rivals AS holder_name,
       first_value(id) OVER rivals AS holder_id, first_value(seq) OVER rivals AS holder_seq
FROM names WHERE name IS NOT NULL
WINDOW rivals AS (
    PARTITION BY kind, lower(strip_accents(rtrim(name, ' '))) ORDER BY id NULLS LAST, seq
)
QUALIFY seq IS NOT NULL AND row_number() OVER rivals > 1
