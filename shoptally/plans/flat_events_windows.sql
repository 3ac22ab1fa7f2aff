WITH timed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS updated_at,
           try_cast(value AS DECIMAL(22, 9)) AS price, try_cast(props AS JSON) -> '$.k' AS k,
           if(json_type(k) IN ('UBIGINT', 'BIGINT'), try_cast(k AS INTEGER), NULL) AS quantity
    FROM events WHERE ts IS NOT NULL
)
SELECT 'event_type_count' AS metric, event_type AS metric_key, count(*)::DOUBLE AS metric_value,
       updated_at
FROM timed GROUP BY ALL
UNION ALL
SELECT 'user_total_spend', 'user_' || user_id, sum(price * quantity)::DOUBLE, updated_at
FROM timed WHERE event_type = 'purchase' GROUP BY ALL
