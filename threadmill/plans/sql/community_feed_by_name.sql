WITH spellings AS (
    SELECT DISTINCT try(url_decode(path[4:])) AS requested_name
    FROM request_log
    WHERE method = 'GET' AND regexp_full_match(path, '/r/([^%]|%[0-9A-Fa-f]{2})*')
), resolved AS (
    SELECT requested_name, min(id) AS community_id
    FROM spellings JOIN communities
      ON lower(strip_accents(rtrim(name, ' '))) = lower(strip_accents(rtrim(requested_name, ' ')))
    GROUP BY requested_name
)
SELECT requested_name,
       row_number() OVER (PARTITION BY requested_name
                          ORDER BY created_at DESC, id DESC)::INT AS rank,
       community_id, community_name, id AS post_id, title, url, created_at, username,
       vote_score, num_upvotes, num_downvotes
FROM resolved JOIN {{post_views}} USING (community_id)
QUALIFY rank <= 25
