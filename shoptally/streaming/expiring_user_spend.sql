WITH marked AS (
    SELECT metric_key AS user_id, arrived_at, amount,
           arrived_at > lag(arrived_at) OVER (PARTITION BY metric_key ORDER BY arrived_at)
                        + INTERVAL 1 HOUR AS starts_anew
    FROM message_contributions WHERE metric = 'user_total_spend'
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY user_id ORDER BY arrived_at) AS number
    FROM marked
)
SELECT user_id, min(arrived_at) AS started_at, max(arrived_at) AS updated_at,
       count(*) AS purchases, sum(amount)::DOUBLE AS total_spend
FROM numbered
GROUP BY user_id, number
HAVING max(arrived_at) + INTERVAL 1 HOUR >= (SELECT max(arrived_at) FROM activity_messages)
