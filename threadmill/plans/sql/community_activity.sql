WITH placed AS (
    SELECT a.kind, a.user_id, p.community_id, date_trunc('month', a.created_at)::DATE AS month
    FROM {{actions}} a JOIN posts p ON p.id = a.post_id JOIN communities c ON c.id = p.community_id
)
SELECT CASE grouping(community_id, month)
            WHEN 0 THEN 'community_month' WHEN 1 THEN 'community' WHEN 2 THEN 'month'
            ELSE 'site' END AS level,
       community_id, month, count(*) FILTER (kind = 'post') AS post_count,
       count(*) FILTER (kind = 'comment') AS comment_count,
       count(*) FILTER (kind = 'vote') AS vote_count, count(DISTINCT user_id) AS active_users
FROM placed
GROUP BY CUBE (community_id, month)
