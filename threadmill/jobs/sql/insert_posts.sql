SELECT * FROM {{judged_posts}}
