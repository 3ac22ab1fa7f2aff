SELECT user_id, event_type = 'login' AS logged_in, least(event_time, arrived_at) AS changed_at,
       session_id
FROM event_messages
WHERE user_id IS NOT NULL AND event_type IN ('login', 'logout')
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY changed_at DESC, partition_id DESC, msg_offset DESC) = 1
