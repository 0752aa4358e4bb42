-- The stored posts that go, by an order of their own or with their community.
SELECT id, coalesce(id IN (SELECT post_id FROM deletions WHERE kind = 'post'), false) AS direct
FROM posts
WHERE id IN (SELECT post_id FROM deletions WHERE kind = 'post')
   OR community_id IN {{deleted_communities}}
