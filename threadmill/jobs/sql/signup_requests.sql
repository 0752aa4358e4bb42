SELECT * FROM {{signups}}
