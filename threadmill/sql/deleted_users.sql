-- The stored users that a deletion order names.
SELECT id FROM users WHERE id IN (SELECT user_id FROM deletions WHERE kind = 'user')
