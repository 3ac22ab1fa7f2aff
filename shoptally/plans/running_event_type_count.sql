SELECT record_id, coalesce(event_type, 'unknown') AS event_type,
       row_number() OVER (PARTITION BY coalesce(event_type, 'unknown')
                          ORDER BY arrived_at, record_id) AS running_count
FROM events_history
