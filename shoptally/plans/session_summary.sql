SELECT user_id, session_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS events, count(viewed) AS page_views, count(DISTINCT viewed) AS distinct_pages,
       first(viewed ORDER BY event_time, record_id) FILTER (viewed IS NOT NULL) AS entry_page,
       last(viewed ORDER BY event_time, record_id) FILTER (viewed IS NOT NULL) AS exit_page,
       count(*) FILTER (event_type = 'login') > 0 AS has_login,
       count(*) FILTER (event_type = 'logout') > 0 AS has_logout
FROM (SELECT *, if(event_type = 'page_view', page, NULL) AS viewed FROM event_records)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, session_id
