WITH saved AS (
    SELECT group_id, topic, partition_id, last(next_offset ORDER BY committed_at, next_offset) AS start
    FROM offset_commits GROUP BY ALL
)
SELECT group_id, metric, metric_key, sum(amount)::DOUBLE AS metric_value
FROM message_contributions
JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic)
LEFT JOIN saved USING (group_id, topic, partition_id)
WHERE start IS NULL OR msg_offset >= start
GROUP BY ALL
