SELECT time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       counted_type AS event_type, count(*) AS events
FROM event_messages
WHERE arrived_at < window_end + INTERVAL 30 SECOND AND event_time <= arrived_at + INTERVAL 60 SECOND
GROUP BY 1, 2
