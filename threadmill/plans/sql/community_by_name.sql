WITH spellings AS (
    SELECT try(url_decode(path[4:])) AS requested_name, count(DISTINCT seq) AS request_count
    FROM request_log
    WHERE method = 'GET' AND regexp_full_match(path, '/r/([^%]|%[0-9A-Fa-f]{2})*')
    GROUP BY requested_name
)
SELECT *
FROM spellings LEFT JOIN communities
  ON lower(strip_accents(rtrim(name, ' '))) = lower(strip_accents(rtrim(requested_name, ' ')))
QUALIFY row_number() OVER (PARTITION BY requested_name ORDER BY id) = 1
