WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', arrived_at)::DATE AS week
    FROM all_records WHERE user_id IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
