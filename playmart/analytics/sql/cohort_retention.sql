-- uses: listening_days
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week FROM activity_log
        WHERE user_id IS NOT NULL AND registration >= 0 AND registration < epoch_ms(TIMESTAMP '2100-01-01')
        GROUP BY user_id
    )
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention
FROM cohorts JOIN listening_days USING (user_id)
WHERE day >= cohort_week
GROUP BY 1, 2, 3
