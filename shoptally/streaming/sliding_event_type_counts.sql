SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) + to_seconds(10 * step) AS window_end,
       counted_type AS event_type, count(*) AS events
FROM (SELECT arrived_at, counted_type, unnest(range(1, 7)) AS step FROM event_messages)
GROUP BY 1, 2
