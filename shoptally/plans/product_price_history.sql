WITH daily AS (
    SELECT product, event_time::DATE AS day, details.price AS price
    FROM activity_records
    WHERE activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart') AND product IS NOT NULL
      AND isfinite(details.price) AND details.price > 0 AND event_time IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product, day ORDER BY count(*) DESC, price DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY day)
              - row_number() OVER (PARTITION BY product, price ORDER BY day) AS run
    FROM daily
)
SELECT product, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY product ORDER BY min(day)) AS valid_to,
       price, count(*) AS days_seen
FROM runs
GROUP BY product, price, run
