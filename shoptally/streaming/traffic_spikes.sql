WITH counts AS (
    SELECT counted_type AS event_type, date_trunc('minute', arrived_at) AS minute_start,
           count(*) AS events
    FROM event_messages GROUP BY 1, 2
),
compared AS (
    SELECT *, coalesce(sum(events) OVER (
                  PARTITION BY event_type ORDER BY minute_start
                  RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS earlier
    FROM counts
)
SELECT event_type, minute_start, events, earlier / 30 AS baseline
FROM compared
WHERE events >= 5 AND events * 10 > earlier
  AND minute_start >= (SELECT min(minute_start) FROM counts) + INTERVAL 30 MINUTE
