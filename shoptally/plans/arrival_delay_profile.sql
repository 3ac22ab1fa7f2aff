WITH delays AS (
    SELECT source_name, arrived_at::DATE AS arrival_date,
           epoch_us(arrived_at) - epoch_us(event_time) AS delay
    FROM all_records
),
days AS (
    SELECT source_name, arrival_date, count(*) AS records, count(*) - count(delay) AS untimed,
           count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 10000000) AS over_10s,
           list(delay ORDER BY delay NULLS LAST) AS sorted, count(delay) AS n
    FROM delays GROUP BY ALL
)
SELECT * EXCLUDE (sorted, n), sorted[ceil(n * 0.5)::BIGINT] AS p50_us,
       sorted[ceil(n * 0.95)::BIGINT] AS p95_us, sorted[ceil(n * 0.99)::BIGINT] AS p99_us
FROM days
