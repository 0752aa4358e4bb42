-- Each request once, with the route that serves it.
SELECT *,
       CASE WHEN regexp_matches(path, '^/(post|r|sort|static)/')
                THEN regexp_extract(path, '^/[a-z]+/')
            WHEN path IN ('/', '/communities', '/vote', '/createPost', '/createComment',
                          '/individualPost', '/logout', '/auth/login', '/auth/logout',
                          '/auth/signup') THEN path
            ELSE 'other' END AS route
FROM {{requests}}
