WITH spaced AS (
    SELECT topic, partition_id, msg_offset, msg_key,
           msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS missing,
           count(msg_key) OVER (PARTITION BY topic, partition_id, msg_key) AS key_messages
    FROM messages
)
SELECT topic, partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (missing > 0) AS gaps, coalesce(max(missing), 0) AS largest_gap,
       count(*) FILTER (msg_key IS NULL) AS null_keys,
       first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
       max(key_messages) AS top_key_messages
FROM spaced
GROUP BY topic, partition_id
