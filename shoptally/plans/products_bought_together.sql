WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS support
    FROM (SELECT DISTINCT user_id, event_time::DATE AS day, product FROM purchase_records
          WHERE user_id IS NOT NULL AND product IS NOT NULL AND event_time IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (user_id, day)) FROM contents) / (a.support * b.support) AS lift
FROM contents a JOIN contents b ON a.user_id = b.user_id AND a.day = b.day AND a.product < b.product
GROUP BY a.product, b.product, a.support, b.support
HAVING count(*) >= 2
