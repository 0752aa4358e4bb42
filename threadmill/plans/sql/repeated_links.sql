WITH parts AS (
    SELECT *, regexp_extract(trim(url, ' '), '^([hH][tT][tT][pP][sS]?://[^/?#]*)([^#]*)',
                             ['origin', 'rest']) AS part
    FROM {{counted_posts}}
)
SELECT regexp_replace(
           translate(part.origin, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           || part.rest, '/$', '') AS link,
       count(*) AS post_count, count(DISTINCT community_id) AS community_count,
       first(id ORDER BY created_at, id) AS first_post_id,
       last(id ORDER BY vote_score, id) AS best_post_id, sum(vote_score)::BIGINT AS total_score
FROM parts WHERE part.origin <> ''
GROUP BY link HAVING count(*) > 1
