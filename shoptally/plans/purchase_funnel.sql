WITH steps AS (
    SELECT user_id, event_time::DATE AS funnel_date, event_time AS time, event_type, activity_type
    FROM all_records WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
step1 AS (
    SELECT user_id, funnel_date, 1 AS step, min(time) AS reached
    FROM steps WHERE event_type = 'login' GROUP BY ALL
),
step2 AS (
    SELECT user_id, funnel_date, 2, min(time) AS reached FROM steps JOIN step1 USING (user_id, funnel_date)
    WHERE event_type = 'page_view' AND time >= step1.reached GROUP BY ALL
),
step3 AS (
    SELECT user_id, funnel_date, 3, min(time) AS reached FROM steps JOIN step2 USING (user_id, funnel_date)
    WHERE activity_type = 'add_to_cart' AND time >= step2.reached GROUP BY ALL
),
step4 AS (
    SELECT user_id, funnel_date, 4, min(time) AS reached FROM steps JOIN step3 USING (user_id, funnel_date)
    WHERE activity_type = 'purchase' AND time >= step3.reached GROUP BY ALL
)
SELECT funnel_date, count(*) FILTER (step = 1) AS logged_in, count(*) FILTER (step = 2) AS viewed,
       count(*) FILTER (step = 3) AS added, count(*) FILTER (step = 4) AS purchased
FROM (FROM step1 UNION ALL FROM step2 UNION ALL FROM step3 UNION ALL FROM step4)
GROUP BY funnel_date
