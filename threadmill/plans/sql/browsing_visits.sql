WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY token ORDER BY ts, seq)
                            + INTERVAL 30 MINUTES, true) AS starts_visit
    FROM {{requests}} WHERE token IS NOT NULL
), numbered AS (
    SELECT *, sum(starts_visit::INT) OVER (PARTITION BY token ORDER BY ts, seq)::INT AS visit_number
    FROM marked
)
SELECT token, visit_number, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS request_count,
       count(*) FILTER (method = 'POST') AS write_count,
       first(path ORDER BY ts, seq) AS entry_path, last(path ORDER BY ts, seq) AS exit_path
FROM numbered
GROUP BY token, visit_number
