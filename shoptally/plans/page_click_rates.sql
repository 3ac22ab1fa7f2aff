WITH views AS (
    SELECT split_part(page, '?', 1) AS page, count(*) AS views
    FROM event_records WHERE event_type = 'page_view' AND page IS NOT NULL GROUP BY 1
),
elements AS (
    SELECT split_part(details.page, '?', 1) AS page, details.element AS element, count(*) AS n
    FROM activity_records WHERE activity_type = 'click' AND details.page IS NOT NULL GROUP BY 1, 2
),
clicks AS (
    SELECT page, sum(n)::BIGINT AS clicks,
           first(element ORDER BY n DESC, element) FILTER (element IS NOT NULL) AS top_element
    FROM elements GROUP BY page
)
SELECT page, coalesce(v.views, 0) AS view_count, coalesce(c.clicks, 0) AS click_count,
       coalesce(c.clicks, 0) / v.views AS clicks_per_view, top_element
FROM views v FULL JOIN clicks c USING (page)
