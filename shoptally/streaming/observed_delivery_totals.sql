SELECT topic, count(*) AS messages_read, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS bytes_read,
       count(*) FILTER (body IS NULL) AS malformed,
       (SELECT count(*) FROM message_contributions c WHERE c.topic = m.topic) AS results_delivered
FROM messages m
GROUP BY topic
