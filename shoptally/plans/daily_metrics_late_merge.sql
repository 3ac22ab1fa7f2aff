SELECT metric_date, metric, metric_key, sum(amount)::DOUBLE AS metric_value,
       count(*) FILTER (arrived_at::DATE > metric_date) AS late_records
FROM (SELECT *, coalesce(event_time, arrived_at)::DATE AS metric_date FROM record_contributions)
GROUP BY ALL
