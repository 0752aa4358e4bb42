SELECT id AS post_id, vote_score, num_upvotes, num_downvotes FROM {{counted_posts}}
