SELECT partition_id, msg_offset, msg_key, arrived_at
FROM messages
WHERE topic = 'user-activity'
WINDOW copies AS (PARTITION BY msg_key, msg_value ORDER BY arrived_at, partition_id, msg_offset)
QUALIFY coalesce(lag(arrived_at) OVER copies + INTERVAL 10 MINUTE < arrived_at, true)
