WITH u AS (
    SELECT id,
           CASE WHEN length(username) > 50 THEN 'too_long'
                WHEN id > min(id) OVER (PARTITION BY lower(strip_accents(rtrim(username, ' '))),
                                                     length(username) > 50) THEN 'duplicate'
                ELSE 'loaded' END AS outcome
    FROM users
), c AS (
    SELECT id,
           CASE WHEN overlong THEN 'too_long'
                WHEN id > min(id) OVER (PARTITION BY lower(strip_accents(rtrim(name, ' '))),
                                                     overlong) THEN 'duplicate'
                ELSE 'loaded' END AS outcome
    FROM (SELECT *, coalesce(length(name) > 30 OR length(description) > 1000, false) AS overlong
          FROM communities)
), loaded_users AS (
    SELECT id FROM u WHERE outcome = 'loaded'
), p AS (
    SELECT id,
           CASE WHEN length(title) > 300 OR length(url) > 2000 THEN 'too_long'
                WHEN user_id IS NOT NULL AND user_id NOT IN (FROM loaded_users)
                  OR community_id IS NOT NULL
                     AND community_id NOT IN (SELECT id FROM c WHERE outcome = 'loaded')
                    THEN 'unknown_parent'
                ELSE 'loaded' END AS outcome
    FROM posts
), children(table_name, id, overlong, user_id, post_id) AS (
    SELECT 'sessions', id::HUGEINT, length(token) > 50, user_id, NULL FROM sessions
    UNION ALL SELECT 'votes', user_id::HUGEINT + post_id, false, user_id, post_id FROM votes
    UNION ALL SELECT 'post_comments', id, length(text) > 10000, user_id, post_id FROM post_comments
), judged(table_name, id, outcome) AS (
    SELECT 'users', * FROM u
    UNION ALL SELECT 'communities', * FROM c
    UNION ALL SELECT 'posts', * FROM p
    UNION ALL
    SELECT table_name, id,
           CASE WHEN overlong THEN 'too_long'
                WHEN user_id IS NOT NULL AND user_id NOT IN (FROM loaded_users)
                  OR post_id IS NOT NULL
                     AND post_id NOT IN (SELECT id FROM p WHERE outcome = 'loaded')
                    THEN 'unknown_parent'
                ELSE 'loaded' END
    FROM children
)
SELECT table_name, outcome, count(*) AS row_count, sum(id)::DECIMAL(38, 0) AS id_sum
FROM judged
GROUP BY table_name, outcome
