SELECT post_id, coalesce(sum(v.vote_direction), 0)::BIGINT AS old_score,
       coalesce(sum(m.vote_direction), 0)::BIGINT AS vote_score,
       count(*) FILTER (m.vote_direction = 1) AS num_upvotes,
       count(*) FILTER (m.vote_direction = -1) AS num_downvotes,
       count(*) FILTER (v.seq IS NULL OR m.vote_direction IS DISTINCT FROM v.vote_direction)
           AS changed_votes
FROM {{merged_votes}} m LEFT JOIN votes v USING (user_id, post_id)
WHERE post_id IN (SELECT post_id FROM {{valid_votes}})
GROUP BY post_id
