WITH lists AS (
    SELECT post_id AS id,
           list({'id': comment_id, 'text': text, 'created_at': created_at, 'updated_at': updated_at,
                 'user': {'id': user_id, 'username': username} } ORDER BY rank) AS comments
    FROM {{newest_comments}} GROUP BY post_id
)
SELECT id, title, url, created_at, username, community_name,
       vote_score, num_upvotes, num_downvotes, coalesce(comments, []) AS comments
FROM {{post_views}} LEFT JOIN lists USING (id)
