WITH steps AS (
    SELECT page AS from_page, lead(page) OVER visit AS to_page,
           (epoch_us(lead(event_time) OVER visit) - epoch_us(event_time)) / 1e6 AS seconds
    FROM event_records
    WHERE event_type = 'page_view' AND user_id IS NOT NULL AND session_id IS NOT NULL
      AND page IS NOT NULL AND event_time IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY event_time, record_id)
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, avg(seconds) AS mean_seconds
FROM steps
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
