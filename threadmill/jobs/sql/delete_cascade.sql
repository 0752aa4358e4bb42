WITH gone AS {{deleted_posts}}
SELECT 'communities' AS table_name, id::VARCHAR AS row_key, 'direct' AS cause
FROM {{deleted_communities}}
UNION ALL SELECT 'posts', id::VARCHAR, if(direct, 'direct', 'cascade') FROM gone
UNION ALL SELECT 'votes', user_id || ':' || post_id, 'cascade'
          FROM votes WHERE post_id IN (SELECT id FROM gone)
UNION ALL SELECT 'post_comments', id::VARCHAR, 'cascade'
          FROM post_comments WHERE post_id IN (SELECT id FROM gone)
