WITH windowed AS (
    SELECT event_type, time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end
    FROM event_messages
),
grid AS (
    SELECT window_end, unnest(['login', 'logout', 'page_view']) AS event_type
    FROM (SELECT unnest(generate_series(min(window_end), max(window_end), INTERVAL 10 SECOND)) AS window_end
          FROM windowed)
),
counts AS (SELECT *, count(*) AS n FROM windowed GROUP BY ALL)
SELECT window_end, event_type, coalesce(n, 0) AS events,
       (sum(coalesce(n, 0)) OVER (PARTITION BY event_type ORDER BY window_end))::BIGINT AS running_count
FROM grid LEFT JOIN counts USING (window_end, event_type)
