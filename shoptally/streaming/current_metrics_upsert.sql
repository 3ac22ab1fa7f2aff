SELECT metric, metric_key, count(*) AS records, sum(amount)::DOUBLE AS metric_value,
       max(arrived_at) AS updated_at
FROM message_contributions
GROUP BY ALL
