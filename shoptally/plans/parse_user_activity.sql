SELECT partition_id, msg_offset,
       if(failed, 'unknown', coalesce(user_id, 'unknown')) AS user_id,
       if(failed, 'parse_error', coalesce(activity_type, 'unknown')) AS activity_type,
       coalesce(if(is_purchase, running_amount, 0), 0)::DOUBLE AS amount
FROM (SELECT *, activity_type = 'purchase' AS is_purchase,
             body IS NULL OR (is_purchase AND running_amount IS NULL) AS failed
      FROM activity_messages)
