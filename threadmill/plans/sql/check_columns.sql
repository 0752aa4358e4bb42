WITH cells AS (
    SELECT seq, 'username' AS column_name, kind, username AS value,
           true AS required, 50 AS max_length
    FROM submissions WHERE kind = 'user'
    UNION SELECT seq, 'name', kind, name, true, 30 FROM submissions WHERE kind = 'community'
    UNION SELECT seq, 'description', kind, description, false, 1000
          FROM submissions WHERE kind = 'community'
    UNION SELECT seq, 'title', kind, title, false, 300 FROM submissions WHERE kind = 'post'
    UNION SELECT seq, 'url', kind, url, false, 2000 FROM submissions WHERE kind = 'post'
    UNION SELECT seq, 'text', kind, text, false, 10000 FROM submissions WHERE kind = 'comment'
)
SELECT seq, column_name, kind, if(value IS NULL, 'missing_value', 'too_long') AS reason,
       length(value)::INT AS actual_length, max_length
FROM cells
WHERE required AND value IS NULL OR length(value) > max_length
