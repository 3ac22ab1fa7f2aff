WITH outer_fields AS (
    FROM (SELECT topic, partition_id, msg_offset, arrived_at, NULL::VARCHAR AS parent_name,
                 unnest(json_keys(body)) AS field_name, unnest(body -> '$.*') AS value,
                 generate_subscripts(json_keys(body), 1) AS place
          FROM messages)
    QUALIFY place = max(place) OVER (PARTITION BY topic, partition_id, msg_offset, field_name)
),
inner_fields AS (
    FROM (SELECT topic, partition_id, msg_offset, arrived_at, o.field_name AS parent_name,
                 unnest(json_keys(o.value)) AS field_name, unnest(o.value -> '$.*') AS value,
                 generate_subscripts(json_keys(o.value), 1) AS place
          FROM outer_fields o)
    QUALIFY place = max(place) OVER (PARTITION BY topic, partition_id, msg_offset, parent_name, field_name)
)
SELECT topic, parent_name, field_name,
       CASE WHEN json_type(value) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS json_kind,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (FROM outer_fields UNION ALL FROM inner_fields)
GROUP BY ALL
