WITH actions AS (FROM credible_messages WHERE topic = 'user-activity' AND product IS NOT NULL)
SELECT partition_id, msg_offset, user_id, product, event_time AS added_at
FROM actions a
WHERE activity_type = 'add_to_cart'
  AND NOT EXISTS (
      FROM actions s
      WHERE s.activity_type IN ('purchase', 'remove_from_cart')
        AND s.user_id = a.user_id AND s.product = a.product
        AND s.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 30 MINUTE)
