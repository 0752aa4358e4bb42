SELECT row_number() OVER (ORDER BY hot_score DESC, id DESC)::INT AS rank, *
FROM {{post_views}}
QUALIFY rank <= 25
