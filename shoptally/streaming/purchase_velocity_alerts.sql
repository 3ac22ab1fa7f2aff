SELECT p.partition_id, p.msg_offset, p.user_id, p.arrived_at,
       count(*) AS recent_purchases, sum(r.amount)::DOUBLE AS recent_spend
FROM declared_purchases p
JOIN declared_purchases r
  ON r.user_id = p.user_id
 AND r.arrived_at > p.arrived_at - INTERVAL 5 MINUTE
 AND (r.arrived_at, r.partition_id, r.msg_offset) <= (p.arrived_at, p.partition_id, p.msg_offset)
GROUP BY 1, 2, 3, 4
HAVING sum(r.amount) > 1000
