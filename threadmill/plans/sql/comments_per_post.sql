SELECT * FROM {{newest_comments}}
