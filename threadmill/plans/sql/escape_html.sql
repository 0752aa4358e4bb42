SELECT source, id,
       replace(replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               '"', '&quot;') AS escaped
FROM (
    SELECT 'username' AS source, id, username AS text FROM users
    UNION ALL SELECT 'community_name', id, name FROM communities
    UNION ALL SELECT 'url', id, url FROM posts
)
