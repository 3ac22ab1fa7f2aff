WITH purchases AS (
    SELECT user_id, try_cast(value AS DECIMAL(22, 9)) AS price, try_cast(props AS JSON) -> '$.k' AS k,
           if(json_type(k) IN ('UBIGINT', 'BIGINT'), try_cast(k AS INTEGER), NULL) AS quantity
    FROM events WHERE event_type = 'purchase'
)
SELECT 'event_type_count' AS metric, coalesce(event_type, 'unknown') AS metric_key,
       count(*)::DOUBLE AS metric_value
FROM events GROUP BY ALL
UNION ALL
SELECT 'user_total_spend', coalesce('user_' || user_id, 'unknown'),
       sum(coalesce(price, 0) * coalesce(quantity, 1))::DOUBLE
FROM purchases GROUP BY ALL
