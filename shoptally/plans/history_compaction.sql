SELECT first(record_id ORDER BY arrived_at, record_id) AS record_id,
       min(arrived_at)::DATE AS arrival_date, count(*) AS copies, max(arrived_at) AS last_arrived_at
FROM activity_records
GROUP BY activity_id, activity_type, user_id, ts_text, details.element, details.page, details.query,
         details.results_count, details.product, details.price, details.quantity
