WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS number,
           count(*) OVER (PARTITION BY topic, partition_id) AS length
    FROM typed_messages
)
SELECT 'catch-up' AS job_name,
       if(topic = 'user-events', 'UserEventsSource', 'UserActivitySource') AS source_name,
       'shop-' || topic || '-consumer' AS group_id, batch_no, partition_id,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, count(*) AS messages,
       min(length - number) AS backlog,
       count(*) FILTER (topic = 'user-events' OR (activity_type = 'purchase' AND running_amount IS NOT NULL)) AS counted
FROM (SELECT *, ceil(number / ceil(max(length) OVER (PARTITION BY topic) / 4))::INTEGER AS batch_no FROM numbered)
GROUP BY topic, batch_no, partition_id
