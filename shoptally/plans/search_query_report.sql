SELECT trim(regexp_replace(lower(details.query), '[ \t\r\n]+', ' ', 'g'), ' ') AS search_text,
       count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (details.results_count = 0) AS empty_searches,
       avg(details.results_count) AS mean_results
FROM activity_history
WHERE activity_type = 'search' AND search_text != ''
GROUP BY 1
