WITH RECURSIVE timeline AS (
    SELECT user_id, event_time, record_id, page, false AS is_purchase
    FROM event_records WHERE event_type = 'page_view' AND page IS NOT NULL
    UNION ALL
    SELECT user_id, event_time, record_id, NULL, true FROM purchase_records
),
views AS (
    SELECT page, lead(event_time) OVER later <= event_time + INTERVAL 30 MINUTE AS stays,
           lead(page) OVER later AS next_page, lead(is_purchase) OVER later AS buys
    FROM timeline
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY event_time, is_purchase, record_id)
    QUALIFY NOT is_purchase
),
chances(step, page, view_count, chance) AS (
    SELECT 0, page, count(*), 0::DOUBLE FROM views GROUP BY page
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM chances), v.page, count(*),
           avg(CASE WHEN stays THEN if(buys, 1, c.chance) ELSE 0 END)
    FROM views v LEFT JOIN chances c ON c.page = v.next_page
    WHERE (SELECT max(step) FROM chances) < 10
    GROUP BY v.page
)
SELECT page, view_count, chance AS purchase_probability FROM chances WHERE step = 10
