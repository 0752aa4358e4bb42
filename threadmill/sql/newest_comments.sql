-- Each post's 25 newest comments that have an author.
SELECT c.post_id,
       row_number() OVER (PARTITION BY c.post_id
                          ORDER BY c.created_at DESC, c.id DESC)::INT AS rank,
       c.id AS comment_id, c.text, c.created_at, c.updated_at, c.user_id, u.username
FROM post_comments c JOIN users u ON u.id = c.user_id
WHERE c.post_id IS NOT NULL
QUALIFY rank <= 25
