SELECT p.record_id, p.user_id, p.amount::DOUBLE AS amount,
       l.event_time AS login_at, l.session_id, l.user_agent
FROM purchase_records p
LEFT JOIN (FROM event_records WHERE event_type = 'login') l
       ON l.user_id = p.user_id
      AND l.event_time BETWEEN p.event_time - INTERVAL 24 HOUR AND p.event_time
QUALIFY row_number() OVER (PARTITION BY p.record_id ORDER BY l.event_time DESC, l.record_id DESC) = 1
