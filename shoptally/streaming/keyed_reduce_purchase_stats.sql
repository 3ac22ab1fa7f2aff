SELECT coalesce(user_id, 'unknown') AS user_id, count(*) AS purchases,
       sum(default_amount)::DOUBLE AS total_spend,
       min(default_amount)::DOUBLE AS smallest_amount,
       max(default_amount)::DOUBLE AS largest_amount,
       first(product ORDER BY arrived_at, record_id) AS first_product,
       last(product ORDER BY arrived_at, record_id) AS last_product
FROM purchase_records
GROUP BY 1
