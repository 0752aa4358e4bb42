WITH answered AS (
    SELECT path,
           CASE WHEN viewed_post_id IN (SELECT id FROM {{post_views}}) THEN NULL
                WHEN viewed_post_id IN (SELECT id FROM posts) THEN 'hidden_post'
                WHEN path LIKE '/post/%' THEN 'unknown_post'
                WHEN regexp_full_match(path, '/r/([^%]|%[0-9A-Fa-f]{2})*')
                 AND lower(strip_accents(rtrim(try(url_decode(path[4:])), ' ')))
                     IN (SELECT lower(strip_accents(rtrim(name, ' '))) FROM communities) THEN NULL
                WHEN path LIKE '/r/%' THEN 'unknown_community'
                WHEN path LIKE '/static/%'
                  OR path IN ('/', '/sort/top', '/sort/hot', '/communities', '/createPost',
                              '/individualPost', '/logout', '/auth/login',
                              '/auth/logout', '/auth/signup') THEN NULL
                WHEN path LIKE '/sort/%' THEN 'unknown_sort'
                ELSE 'no_route' END AS reason
    FROM {{requests}} WHERE method = 'GET'
)
SELECT path, reason, count(*) AS request_count
FROM answered WHERE reason IS NOT NULL
GROUP BY path, reason
