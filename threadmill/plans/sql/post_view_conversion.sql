WITH forms AS {{forms}}, views AS (
    SELECT v.seq, v.viewed_post_id AS post_id,
           bool_or(r.path = '/vote') AS voted, bool_or(r.path = '/createComment') AS commented
    FROM forms v
    LEFT JOIN (SELECT * FROM forms WHERE method = 'POST') r
      ON r.token = v.token AND r.post_number = v.viewed_post_id
     AND r.ts > v.ts AND r.ts <= v.ts + INTERVAL 30 MINUTES
    WHERE v.token IS NOT NULL AND v.viewed_post_id IN (SELECT id FROM posts)
    GROUP BY v.seq, v.viewed_post_id
)
SELECT post_id, count(*) AS view_count, count(*) FILTER (voted) AS voted_views,
       count(*) FILTER (commented) AS commented_views,
       count(*) FILTER (voted OR commented) / count(*) AS conversion
FROM views
GROUP BY post_id
