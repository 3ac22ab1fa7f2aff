SELECT partition_id, msg_offset, coalesce(user_id, 'unknown') AS user_id, counted_type AS event_type,
       coalesce(ts_text, strftime(arrived_at, '%Y-%m-%dT%H:%M:%S.%f')) AS ts_text
FROM event_messages
