-- Both history tables with their event time, null where the sender's clock text is not valid.
all_records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(ts_text AS TIMESTAMP) END AS event_time
    FROM (SELECT 'events' AS source_name, * FROM events_history
          UNION ALL BY NAME
          SELECT 'activity' AS source_name, * FROM activity_history)
),
event_records AS (
    SELECT *, metadata.ip AS ip, metadata.user_agent AS user_agent, metadata.page AS page
    FROM all_records WHERE source_name = 'events'
),
activity_records AS (
    SELECT *, details.product AS product, details.quantity AS quantity,
           try_cast(details.price AS DECIMAL(22, 9)) AS exact_price
    FROM all_records WHERE source_name = 'activity'
),
purchase_records AS (
    SELECT *, exact_price * quantity AS amount,
           coalesce(exact_price, 0) * coalesce(quantity, 1) AS default_amount
    FROM activity_records WHERE activity_type = 'purchase'
),
record_contributions AS (
    SELECT 'event_type_count' AS metric, coalesce(event_type, 'unknown') AS metric_key, 1 AS amount,
           arrived_at, event_time
    FROM event_records
    UNION ALL
    SELECT 'user_total_spend', coalesce(user_id, 'unknown'), default_amount, arrived_at, event_time
    FROM purchase_records
)
