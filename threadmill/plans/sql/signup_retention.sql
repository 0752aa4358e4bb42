WITH cohorts AS (
    SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM users
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS month_offset,
       cohort_size, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_size AS retention
FROM {{actions}} JOIN cohorts USING (user_id)
WHERE created_at >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
