WITH hosts AS (
    SELECT community_id,
           regexp_replace(
               translate(regexp_extract(trim(url, ' '), '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '^www\.', '') AS host,
           count(*) AS post_count, count(DISTINCT user_id) AS author_count,
           sum(vote_score)::BIGINT AS total_score
    FROM {{post_views}}
    GROUP BY ALL
)
SELECT community_id,
       row_number() OVER (PARTITION BY community_id
                          ORDER BY total_score DESC, post_count DESC, host)::INT AS rank,
       host, post_count, author_count, total_score
FROM hosts WHERE host <> ''
QUALIFY rank <= 25
