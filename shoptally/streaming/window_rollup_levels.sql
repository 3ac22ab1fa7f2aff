WITH base AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS start, count(*) AS n, sum(amount) AS total
    FROM declared_purchases GROUP BY 1
),
periods AS (
    SELECT 'minute' AS grain, date_trunc('minute', start) + INTERVAL 1 MINUTE AS window_end, * FROM base
    UNION ALL
    SELECT 'hour', date_trunc('hour', start) + INTERVAL 1 HOUR, * FROM base
)
SELECT grain, window_end, sum(n)::BIGINT AS purchases, sum(total)::DOUBLE AS spend,
       count(*) AS active_windows, max(total)::DOUBLE AS peak_spend
FROM periods
GROUP BY ALL
