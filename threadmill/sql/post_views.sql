-- The visible posts with their vote counts, author and community.
SELECT p.id, p.title, p.url, p.created_at, p.updated_at,
       p.vote_score, p.num_upvotes, p.num_downvotes,
       p.user_id, u.username, u.created_at AS user_created_at, u.updated_at AS user_updated_at,
       p.community_id, c.name AS community_name, c.description AS community_description,
       c.created_at AS community_created_at, c.updated_at AS community_updated_at,
       p.vote_score / greatest(date_sub('second', p.created_at, TIMESTAMP '2024-07-01'), 1)
           AS hot_score
FROM {{counted_posts}} p
JOIN users u ON u.id = p.user_id
JOIN communities c ON c.id = p.community_id
