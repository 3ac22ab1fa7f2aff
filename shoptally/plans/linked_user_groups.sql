WITH RECURSIVE uses AS (SELECT DISTINCT user_id, ip FROM event_records WHERE user_id IS NOT NULL),
shared AS (FROM uses WHERE ip != '' QUALIFY count(*) OVER (PARTITION BY ip) <= 20),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM shared a JOIN shared b USING (ip)),
reaches(user_id, other) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT user_id, b FROM reaches JOIN links ON other = a
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size
FROM reaches
GROUP BY user_id
