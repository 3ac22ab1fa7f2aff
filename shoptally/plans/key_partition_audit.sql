SELECT topic, count(DISTINCT msg_key) AS distinct_keys,
       count(DISTINCT msg_key) FILTER (partition_id <> home) AS scattered_keys,
       count(*) AS keyed_messages, count(*) FILTER (partition_id <> home) AS stray_messages
FROM messages
JOIN (SELECT topic, msg_key, mode(partition_id) AS home FROM messages GROUP BY ALL) USING (topic, msg_key)
GROUP BY topic
