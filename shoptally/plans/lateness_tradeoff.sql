WITH judged AS (
    SELECT metric, amount, allowed_seconds,
           arrived_at >= time_bucket(INTERVAL 10 SECOND, event_time) + to_seconds(10 + allowed_seconds) AS missed
    FROM (SELECT *, unnest([0, 1, 5, 10, 30, 60, 600, 3600]) AS allowed_seconds FROM declared_contributions)
    WHERE event_time IS NOT NULL AND amount IS NOT NULL
)
SELECT metric, allowed_seconds, count(*) FILTER (missed) AS missed_records,
       missed_records / count(*) AS missed_share, sum(if(missed, amount, 0))::DOUBLE AS missed_value
FROM judged
GROUP BY 1, 2
