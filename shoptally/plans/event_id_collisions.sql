SELECT event_id, count(*) AS records,
       count(DISTINCT (event_type, user_id, ts_text, session_id, ip, user_agent, page)) AS payloads,
       count(DISTINCT user_id) AS users,
       CASE payloads WHEN 1 THEN 'retry' WHEN records THEN 'collision' ELSE 'mixed' END AS verdict
FROM event_records
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) >= 2
