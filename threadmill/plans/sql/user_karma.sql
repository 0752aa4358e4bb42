WITH counted AS {{counted_posts}}, summed AS (
    SELECT u.id AS user_id, username,
           (SELECT count(*) FROM posts p WHERE p.user_id = u.id) AS post_count,
           (SELECT count(*) FROM post_comments c WHERE c.user_id = u.id) AS comment_count,
           (SELECT count(*) FROM votes v WHERE v.user_id = u.id AND vote_direction = 1)
               AS upvotes_given,
           (SELECT count(*) FROM votes v WHERE v.user_id = u.id AND vote_direction = -1)
               AS downvotes_given,
           (SELECT coalesce(sum(vote_score), 0)::BIGINT FROM counted p WHERE p.user_id = u.id)
               AS karma,
           (SELECT last(p.id ORDER BY vote_score, p.id) FROM counted p WHERE p.user_id = u.id)
               AS best_post_id
    FROM users u
)
SELECT *, rank() OVER (ORDER BY karma DESC) AS karma_rank FROM summed
