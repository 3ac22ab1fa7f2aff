WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS starts_anew
    FROM credible_messages
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY user_id ORDER BY event_time) AS number
    FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) FILTER (topic = 'user-events') AS events,
       count(*) FILTER (topic = 'user-activity') AS activities,
       coalesce(sum(declared_amount) FILTER (topic = 'user-activity' AND activity_type = 'purchase'),
                0)::DOUBLE AS spend
FROM numbered
GROUP BY user_id, number
