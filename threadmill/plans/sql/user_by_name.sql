WITH spellings AS (
    SELECT username AS requested_name, count(*) AS request_count
    FROM {{forms}} WHERE method = 'POST' AND path = '/auth/login' AND username IS NOT NULL
    GROUP BY username
)
SELECT *
FROM spellings LEFT JOIN users
  ON lower(strip_accents(rtrim(username, ' '))) = lower(strip_accents(rtrim(requested_name, ' ')))
QUALIFY row_number() OVER (PARTITION BY requested_name ORDER BY id) = 1
