WITH checked AS (
    SELECT DISTINCT seq, ts, name, description, lower(strip_accents(rtrim(name, ' '))) AS name_key,
           CASE WHEN name IS NULL THEN 'missing_value'
                WHEN length(name) > 30 OR length(description) > 1000 THEN 'too_long' END AS reason
    FROM submissions WHERE kind = 'community'
), judged AS (
    SELECT seq, ts, name, description,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN name_key IN (SELECT lower(strip_accents(rtrim(name, ' '))) FROM communities)
                  OR seq > min(seq) OVER (PARTITION BY name_key, reason) THEN 'duplicate'
                ELSE 'accepted' END AS outcome
    FROM checked
), inserted AS (
    SELECT seq,
           (SELECT coalesce(max(id), 0) FROM communities) + row_number() OVER (ORDER BY seq) AS id,
           coalesce(date_trunc('second', ts), TIMESTAMP '2024-07-15') AS created_at
    FROM judged WHERE outcome = 'accepted'
)
SELECT * EXCLUDE (ts), created_at AS updated_at FROM judged LEFT JOIN inserted USING (seq)
