SELECT metric, metric_key, sum(if(is_history, amount, 0))::DOUBLE AS history_value,
       sum(amount)::DOUBLE AS metric_value
FROM (SELECT metric, metric_key, amount, true AS is_history FROM record_contributions
      UNION ALL
      SELECT metric, metric_key, amount, false FROM message_contributions)
GROUP BY ALL
