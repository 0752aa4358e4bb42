SELECT seq, method, path, token, malformed,
       username, post_id, vote_direction, community_id, title, url, text
FROM {{forms}}
