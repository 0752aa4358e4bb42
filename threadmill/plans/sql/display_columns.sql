SELECT id AS post_id, '/post/' || id AS post_link, '/u/' || username AS user_link,
       '/r/' || community_name AS community_link,
       printf('Score: %d Upvotes: %d Downvotes: %d', vote_score, num_upvotes, num_downvotes)
           AS score_line
FROM {{post_views}}
