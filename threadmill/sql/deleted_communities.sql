-- The stored communities that a deletion order names.
SELECT id FROM communities WHERE id IN (SELECT community_id FROM deletions WHERE kind = 'community')
