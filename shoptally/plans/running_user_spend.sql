SELECT record_id, coalesce(user_id, 'unknown') AS user_id, default_amount::DOUBLE AS amount,
       (sum(default_amount) OVER (PARTITION BY coalesce(user_id, 'unknown')
                                  ORDER BY arrived_at, record_id))::DOUBLE AS running_spend
FROM purchase_records
