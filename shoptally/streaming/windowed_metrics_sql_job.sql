SELECT metric, metric_key, sum(amount)::DOUBLE AS metric_value,
       time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS updated_at
FROM declared_contributions
GROUP BY ALL
