SELECT topic, date_trunc('hour', arrived_at) AS arrival_hour,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN coalesce(user_id, '') = '' THEN 'no_user'
            WHEN coalesce(if(topic = 'user-events', event_type, activity_type), '') = '' THEN 'no_type'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN topic = 'user-activity' AND activity_type = 'purchase'
                 AND (price IS NULL OR quantity IS NULL) THEN 'bad_amount'
            ELSE 'landed' END AS outcome,
       count(*) AS messages
FROM typed_messages
GROUP BY ALL
