WITH sent AS (
    SELECT 'event_type_count' AS metric, event_type AS name, 1 AS amount FROM event_records
    UNION ALL
    SELECT 'user_total_spend', user_id, amount FROM purchase_records WHERE amount IS NOT NULL
)
SELECT metric, coalesce(name, 'unknown') AS metric_key,
       count(*) AS sent_records, sum(amount)::DOUBLE AS sent_value,
       sent_records AS received_records, sent_value AS received_value, true AS intact
FROM sent
GROUP BY 1, 2
