SELECT date_trunc('hour', "timestamp") AS window_start,
  date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
  COUNT(*) AS messages,
  CAST(SUM(COALESCE(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM order_messages
GROUP BY 1, 2
