WITH commits AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
    FROM offset_commits
),
ends AS (
    SELECT DISTINCT topic, partition_id, arrived_at,
           max(msg_offset + 1) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) AS end_offset
    FROM messages
)
SELECT group_id, c.topic, c.partition_id, committed_at, next_offset, end_offset,
       greatest(end_offset - next_offset, 0) AS offset_lag,
       coalesce(next_offset < lag(next_offset) OVER (PARTITION BY group_id, c.topic, c.partition_id
                                                     ORDER BY committed_at, next_offset), false) AS rewound
FROM commits c
ASOF LEFT JOIN ends e
  ON c.topic = e.topic AND c.partition_id = e.partition_id AND c.committed_at >= e.arrived_at
