WITH foreign_keys(child_table, child_column, parent_table) AS (
    VALUES ('sessions', 'user_id', 'users'), ('posts', 'user_id', 'users'),
           ('posts', 'community_id', 'communities'), ('votes', 'user_id', 'users'),
           ('votes', 'post_id', 'posts'), ('post_comments', 'user_id', 'users'),
           ('post_comments', 'post_id', 'posts')
), children(child_table, child_column, named) AS (
    SELECT 'sessions', 'user_id', user_id FROM sessions
    UNION ALL SELECT 'posts', 'user_id', user_id FROM posts
    UNION ALL SELECT 'posts', 'community_id', community_id FROM posts
    UNION ALL SELECT 'votes', 'user_id', user_id FROM votes
    UNION ALL SELECT 'votes', 'post_id', post_id FROM votes
    UNION ALL SELECT 'post_comments', 'user_id', user_id FROM post_comments
    UNION ALL SELECT 'post_comments', 'post_id', post_id FROM post_comments
), parents(parent_table, id) AS (
    SELECT 'users', id FROM users
    UNION ALL SELECT 'communities', id FROM communities
    UNION ALL SELECT 'posts', id FROM posts
)
SELECT k.*, count(c.child_table) AS row_count, count(c.child_table) - count(named) AS null_count,
       count(named) FILTER (p.id IS NULL) AS dangling_rows,
       count(DISTINCT named) FILTER (p.id IS NULL) AS missing_parents,
       min(named) FILTER (p.id IS NULL) AS least_missing_id
FROM foreign_keys k
LEFT JOIN children c ON c.child_table = k.child_table AND c.child_column = k.child_column
LEFT JOIN parents p ON p.parent_table = k.parent_table AND p.id = c.named
GROUP BY ALL
