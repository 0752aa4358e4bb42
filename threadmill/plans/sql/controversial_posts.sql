SELECT community_id,
       row_number() OVER (PARTITION BY community_id
                          ORDER BY dissent DESC, num_upvotes + num_downvotes, id DESC)::INT AS rank,
       id AS post_id, num_upvotes, num_downvotes, dissent,
       num_upvotes / (num_upvotes + num_downvotes) AS upvote_share
FROM (SELECT *, least(num_upvotes, num_downvotes) AS dissent FROM {{post_views}})
WHERE dissent > 0
QUALIFY rank <= 25
