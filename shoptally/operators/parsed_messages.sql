-- Both topics. `body` is null unless the value is one JSON object.
messages AS (
    SELECT topic, partition_id, msg_offset, msg_key, msg_value,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                THEN msg_value::JSON END AS body
    FROM (SELECT 'user-events' AS topic, * FROM events_topic
          UNION ALL
          SELECT 'user-activity' AS topic, * FROM activity_topic)
),
-- Names and values are searched back to front, so that the last of a repeated name counts.
top_level AS (
    SELECT * EXCLUDE (names, vals),
           vals[list_position(names, 'event_id')] ->> '$' AS event_id,
           vals[list_position(names, 'event_type')] ->> '$' AS event_type,
           vals[list_position(names, 'activity_id')] ->> '$' AS activity_id,
           vals[list_position(names, 'activity_type')] ->> '$' AS activity_type,
           vals[list_position(names, 'user_id')] ->> '$' AS user_id,
           vals[list_position(names, 'timestamp')] ->> '$' AS ts_text,
           vals[list_position(names, 'session_id')] ->> '$' AS session_id,
           vals[list_position(names, if(topic = 'user-events', 'metadata', 'details'))] AS nested
    FROM (SELECT *, list_reverse(json_keys(body)) AS names, list_reverse(body -> '$.*') AS vals
          FROM messages)
),
second_level AS (
    SELECT * EXCLUDE (names, vals),
           vals[list_position(names, 'page')] ->> '$' AS page,
           vals[list_position(names, 'product')] ->> '$' AS product,
           vals[list_position(names, 'price')] AS raw_price,
           vals[list_position(names, 'quantity')] AS raw_quantity,
           vals[list_position(names, 'results_count')] AS raw_results
    FROM (SELECT *, list_reverse(json_keys(nested)) AS names, list_reverse(nested -> '$.*') AS vals
          FROM top_level)
),
typed_messages AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN try_cast(ts_text AS TIMESTAMP) END AS event_time,
           CASE WHEN json_type(raw_price) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN raw_price::DOUBLE END AS price,
           CASE WHEN json_type(raw_quantity) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN raw_quantity::DOUBLE END AS any_quantity,
           CASE WHEN json_type(raw_quantity) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(raw_quantity AS INTEGER) END AS quantity,
           CASE WHEN json_type(raw_results) IN ('UBIGINT', 'BIGINT')
                THEN try_cast(raw_results AS INTEGER) END AS results_count,
           price::DECIMAL(22, 9) * quantity AS declared_amount,
           CASE WHEN (nested IS NULL OR json_type(nested) = 'OBJECT')
                 AND (raw_price IS NULL OR price IS NOT NULL)
                 AND (raw_quantity IS NULL OR any_quantity IS NOT NULL)
                THEN coalesce(price, 0)::DECIMAL(22, 9) * coalesce(any_quantity, 1)::DECIMAL(16, 6)
           END AS running_amount
    FROM second_level
),
event_messages AS (
    SELECT *, if(body IS NULL, 'parse_error', coalesce(event_type, 'unknown')) AS counted_type
    FROM typed_messages WHERE topic = 'user-events'
),
activity_messages AS (
    SELECT * FROM typed_messages WHERE topic = 'user-activity'
),
declared_purchases AS (
    SELECT *, declared_amount AS amount FROM activity_messages
    WHERE activity_type = 'purchase' AND declared_amount IS NOT NULL
),
credible_messages AS (
    SELECT * FROM typed_messages
    WHERE user_id IS NOT NULL
      AND event_time BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE
),
-- What each message adds to a metric in the running dialect.
message_contributions AS (
    SELECT *, 'event_type_count' AS metric, counted_type AS metric_key, 1 AS amount
    FROM event_messages
    UNION ALL BY NAME
    SELECT *, 'user_total_spend' AS metric, coalesce(user_id, 'unknown') AS metric_key,
           running_amount AS amount
    FROM activity_messages WHERE activity_type = 'purchase' AND running_amount IS NOT NULL
),
-- The same in the declared dialect.
declared_contributions AS (
    SELECT 'event_type_count' AS metric, event_type AS metric_key, 1 AS amount, arrived_at, event_time
    FROM event_messages WHERE body IS NOT NULL
    UNION ALL
    SELECT 'user_total_spend', user_id, declared_amount, arrived_at, event_time
    FROM activity_messages WHERE activity_type = 'purchase'
)
