-- Each request once, with its session token and the post whose page it asks for.
SELECT seq, ts, method, path, body,
       nullif(CASE WHEN regexp_full_match(value, '([^%]|%[0-9A-Fa-f]{2})*')
                   THEN try(url_decode(value)) ELSE value END, '') AS token,
       CASE WHEN method = 'GET' AND regexp_full_match(path, '/post/ *[+-]?[0-9]+ *')
            THEN try_cast(path[7:] AS BIGINT) END AS viewed_post_id
FROM (
    SELECT DISTINCT *, trim(regexp_extract(cookie, '(^|;) *SESSION *=([^;]*)', 2), ' ') AS value
    FROM request_log
)
