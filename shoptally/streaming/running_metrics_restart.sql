SELECT metric, metric_key,
       (sum(amount) FILTER (arrived_at < TIMESTAMP '2025-04-07 06:00:00'))::DOUBLE AS value_at_stop,
       sum(amount)::DOUBLE AS metric_value
FROM message_contributions
GROUP BY ALL
