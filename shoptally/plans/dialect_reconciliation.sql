SELECT coalesce(user_id, 'unknown') AS user_id, count(*) AS purchases,
       sum(running_amount)::DOUBLE AS running_total, sum(declared_amount)::DOUBLE AS windowed_total,
       count(*) FILTER (running_amount IS NOT NULL AND declared_amount IS NULL) AS running_only,
       count(*) FILTER (running_amount IS NULL AND declared_amount IS NULL) AS unusable
FROM activity_messages
WHERE activity_type = 'purchase'
GROUP BY 1
