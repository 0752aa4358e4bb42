SELECT p.id, p.title, p.url, p.created_at, p.updated_at, vote_score, num_upvotes, num_downvotes,
       u AS "user", c AS community
FROM {{counted_posts}} p
JOIN users u ON u.id = p.user_id
JOIN communities c ON c.id = p.community_id
WHERE p.id IN (SELECT viewed_post_id FROM {{requests}})
