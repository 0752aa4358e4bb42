SELECT date_trunc('hour', ts) AS hour_start, method, route,
       count(*) AS request_count, count(token) AS token_requests
FROM {{routed_requests}}
GROUP BY ALL
