-- Each request once, with the fields of its body as text and, for the ids, as numbers.
WITH pairs AS (
    SELECT seq, replace(unnest(string_split(body, '&')), '+', ' ') AS pair
    FROM (SELECT DISTINCT seq, body FROM request_log)
), fields AS (
    SELECT seq,
           NOT regexp_full_match(pair, '([^%]|%[0-9A-Fa-f]{2})*') AS broken,
           try(url_decode(split_part(pair, '=', 1))) AS key,
           try(url_decode(regexp_replace(pair, '^[^=]*=?', ''))) AS value
    FROM pairs WHERE pair <> ''
), bad AS (
    SELECT seq FROM fields GROUP BY seq HAVING bool_or(broken) OR count(DISTINCT key) < count(*)
), forms AS (
    SELECT seq,
           max(value) FILTER (key = 'username') AS username,
           max(value) FILTER (key = 'postId') AS post_id,
           max(value) FILTER (key = 'voteDirection') AS vote_direction,
           max(value) FILTER (key = 'communityId') AS community_id,
           max(value) FILTER (key = 'title') AS title,
           max(value) FILTER (key = 'url') AS url,
           max(value) FILTER (key = 'text') AS text
    FROM fields ANTI JOIN bad USING (seq) GROUP BY seq
)
SELECT r.*, r.seq IN (SELECT seq FROM bad) AS malformed, f.* EXCLUDE (seq),
       try_cast(regexp_extract(post_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS post_number,
       try_cast(regexp_extract(community_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
           AS community_number,
       try_cast(regexp_extract(vote_direction, '^ *([+-]?0*[01]) *$', 1) AS TINYINT) AS direction
FROM {{requests}} r LEFT JOIN forms f USING (seq)
