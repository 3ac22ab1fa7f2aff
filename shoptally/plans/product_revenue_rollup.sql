SELECT ['product_day', 'product', 'day', 'total'][grouping(product, sale_date) + 1] AS grain,
       product, sale_date, count(*) AS purchases, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT *, coalesce(event_time, arrived_at)::DATE AS sale_date FROM purchase_records)
GROUP BY CUBE (product, sale_date)
HAVING count(*) > 0
