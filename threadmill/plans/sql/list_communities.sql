SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS rank, * FROM communities
