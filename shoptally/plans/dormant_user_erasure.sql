SELECT source_name, arrived_at::DATE AS arrival_date,
       count(*) FILTER (NOT erased) AS kept_records, count(*) FILTER (erased) AS erased_records,
       count(DISTINCT user_id) FILTER (erased) AS erased_users,
       sum(if(erased, 0, spend))::DOUBLE AS kept_spend, sum(if(erased, spend, 0))::DOUBLE AS erased_spend
FROM (SELECT r.source_name, r.arrived_at, r.user_id, coalesce(p.default_amount, 0) AS spend,
             r.user_id IS NOT NULL
             AND max(r.arrived_at) OVER (PARTITION BY r.user_id) < max(r.arrived_at) OVER () - INTERVAL 504 HOUR AS erased
      FROM all_records AS r LEFT JOIN purchase_records AS p USING (source_name, record_id))
GROUP BY ALL
