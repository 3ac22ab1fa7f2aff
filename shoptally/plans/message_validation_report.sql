WITH event_objects AS (FROM event_messages WHERE body IS NOT NULL),
activity_objects AS (FROM activity_messages WHERE body IS NOT NULL),
products AS (FROM activity_objects WHERE activity_type IN ('purchase', 'add_to_cart', 'remove_from_cart'))
SELECT topic, rule_name, checked, checked - passed AS violations
FROM (
    SELECT 'user-events' AS topic, 'key_is_user' AS rule_name, count(*) AS checked,
           count(*) FILTER (msg_key IS NOT DISTINCT FROM nullif(user_id, '')) AS passed
    FROM event_objects
    UNION ALL
    SELECT 'user-events', 'known_type', count(*),
           count(*) FILTER (event_type IN ('login', 'logout', 'page_view'))
    FROM event_objects
    UNION ALL
    SELECT 'user-events', 'page_only_on_views', count(*),
           count(*) FILTER ((page IS NOT NULL) = (event_type IS NOT DISTINCT FROM 'page_view'))
    FROM event_objects
    UNION ALL
    SELECT 'user-activity', 'key_is_user', count(*),
           count(*) FILTER (msg_key IS NOT DISTINCT FROM nullif(user_id, ''))
    FROM activity_objects
    UNION ALL
    SELECT 'user-activity', 'known_type', count(*),
           count(*) FILTER (activity_type IN ('click', 'search', 'purchase', 'add_to_cart', 'remove_from_cart'))
    FROM activity_objects
    UNION ALL
    SELECT 'user-activity', 'price_range', count(*), count(*) FILTER (price BETWEEN 9.99 AND 999.99)
    FROM products
    UNION ALL
    SELECT 'user-activity', 'quantity_range', count(*), count(*) FILTER (quantity BETWEEN 1 AND 5)
    FROM products
    UNION ALL
    SELECT 'user-activity', 'results_range', count(*), count(*) FILTER (results_count BETWEEN 0 AND 50)
    FROM activity_objects WHERE activity_type = 'search'
)
