SELECT row_number() OVER (ORDER BY created_at, vote_score DESC, id DESC)::INT AS rank,
       * EXCLUDE (hot_score)
FROM {{post_views}}
QUALIFY rank <= 25
