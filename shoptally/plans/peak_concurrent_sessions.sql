WITH logins AS (
    SELECT record_id, event_time AS opened,
           least(lead(event_time) OVER (PARTITION BY user_id, session_id ORDER BY event_time, record_id),
                 event_time + INTERVAL 30 MINUTE) AS closed
    FROM event_records
    WHERE event_type IN ('login', 'logout')
      AND user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_type = 'login'
),
open_at_login AS (
    SELECT l.opened, count(o.record_id) AS open
    FROM logins l LEFT JOIN logins o ON o.opened <= l.opened AND l.opened < o.closed
    GROUP BY l.record_id, l.opened
)
SELECT date_trunc('hour', opened) AS hour_start, count(*) AS logins, max(open) AS peak_open
FROM open_at_login
GROUP BY 1
