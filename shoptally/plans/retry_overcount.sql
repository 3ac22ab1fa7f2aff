WITH numbered AS (
    SELECT 'event_type_count' AS metric, event_type AS name, 1 AS amount,
           row_number() OVER (PARTITION BY event_id, event_type, user_id, ts_text, session_id,
                                           ip, user_agent, page) AS delivery
    FROM event_records
    UNION ALL
    SELECT 'user_total_spend', user_id, default_amount,
           row_number() OVER (PARTITION BY activity_id, user_id, ts_text, details.element, details.page,
                                           details.query, details.results_count, product, details.price,
                                           quantity)
    FROM purchase_records
)
SELECT metric, coalesce(name, 'unknown') AS metric_key, count(*) AS records,
       count(*) FILTER (delivery > 1) AS repeats, sum(amount)::DOUBLE AS metric_value,
       (sum(amount) FILTER (delivery > 1))::DOUBLE AS excess_value
FROM numbered
GROUP BY 1, 2
HAVING repeats > 0
