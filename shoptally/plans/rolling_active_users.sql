WITH days AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM all_records WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT active_date,
       count(DISTINCT user_id) FILTER (day = active_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > active_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS active_date FROM days)
JOIN days ON day BETWEEN active_date - 27 AND active_date
GROUP BY active_date
