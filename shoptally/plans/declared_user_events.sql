SELECT partition_id, msg_offset, event_id, event_type, user_id, ts_text AS "timestamp", session_id,
       arrived_at AS proc_time, event_time
FROM event_messages
WHERE body IS NOT NULL
