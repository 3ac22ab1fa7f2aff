WITH past AS (
    SELECT user_id, count(amount) AS n, avg(amount) AS mean, max(amount) AS largest
    FROM purchase_records GROUP BY user_id
)
SELECT partition_id, msg_offset, user_id, amount::DOUBLE AS amount,
       coalesce(n, 0) AS past_purchases, mean::DOUBLE AS past_mean, largest::DOUBLE AS past_largest,
       coalesce(declared_amount > largest, false) AS above_history
FROM declared_purchases LEFT JOIN past USING (user_id)
