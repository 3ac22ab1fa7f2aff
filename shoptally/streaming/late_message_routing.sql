SELECT partition_id, msg_offset, user_id, event_time,
       max(event_time) OVER (PARTITION BY partition_id ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
FROM activity_messages
WHERE event_time <= arrived_at + INTERVAL 60 SECOND
QUALIFY event_time < progress - INTERVAL 30 SECOND
