SELECT *, malformed / messages AS malformed_share,
       messages >= 20 AND malformed * 20 > messages AS alert
FROM (SELECT topic, time_bucket(INTERVAL 5 MINUTE, arrived_at) + INTERVAL 5 MINUTE AS window_end,
             count(*) AS messages, count(*) FILTER (body IS NULL) AS malformed
      FROM messages
      GROUP BY ALL)
