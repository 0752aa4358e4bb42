SELECT seq, user_id, post_id, direction,
       CASE WHEN direction IS NULL THEN 'bad_direction'
            WHEN user_id IS NULL OR post_id IS NULL THEN 'missing_value'
            WHEN user_id NOT IN (SELECT id FROM users)
              OR post_id NOT IN (SELECT id FROM posts) THEN 'unknown_parent'
            ELSE 'valid' END AS outcome
FROM (
    SELECT DISTINCT *,
           try_cast(regexp_extract(vote_direction, '^ *([+-]?0*[01]) *$', 1) AS TINYINT)
               AS direction
    FROM vote_log
)
