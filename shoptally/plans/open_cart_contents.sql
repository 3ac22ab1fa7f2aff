WITH carts AS (
    SELECT user_id, product, max(event_time) AS changed_at,
           list(if(activity_type = 'add_to_cart', quantity, -quantity)::BIGINT
                ORDER BY event_time, record_id) AS changes
    FROM activity_records
    WHERE activity_type IN ('add_to_cart', 'remove_from_cart', 'purchase') AND quantity > 0
      AND user_id IS NOT NULL AND product IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, product
)
SELECT user_id, product,
       list_reduce(changes, lambda held, change: greatest(held + change, 0), 0::BIGINT) AS units,
       changed_at
FROM carts
WHERE units > 0
