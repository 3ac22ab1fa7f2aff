SELECT p.partition_id, p.msg_offset, p.user_id, p.event_time AS purchased_at,
       count(v.msg_offset) AS page_views,
       last(v.page ORDER BY v.event_time, v.partition_id, v.msg_offset) AS last_page
FROM (FROM credible_messages WHERE topic = 'user-activity' AND activity_type = 'purchase') p
LEFT JOIN (FROM credible_messages WHERE topic = 'user-events' AND event_type = 'page_view') v
       ON v.user_id = p.user_id
      AND v.event_time BETWEEN p.event_time - INTERVAL 5 MINUTE AND p.event_time
GROUP BY 1, 2, 3, 4
