SELECT partition_id, msg_offset, activity_id, activity_type, user_id, ts_text AS "timestamp",
       product, price, quantity, arrived_at AS proc_time
FROM activity_messages
WHERE body IS NOT NULL
