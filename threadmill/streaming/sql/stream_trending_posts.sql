WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, ts) - to_hours(6 * unnest(range(4))) AS window_start
    FROM {{valid_votes}}
), counted AS (
    SELECT window_start, post_id, count(DISTINCT user_id) FILTER (vote_direction = 1) AS upvoters,
           count(*) AS vote_events
    FROM windowed GROUP BY window_start, post_id
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY upvoters DESC, post_id DESC)::INT
           AS rank,
       post_id, upvoters, vote_events
FROM counted WHERE upvoters > 0
QUALIFY rank <= 25
