SELECT * FROM {{merged_votes}}
