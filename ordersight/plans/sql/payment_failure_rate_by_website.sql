SELECT website, payment_type, COUNT(*) AS attempts,
  COUNT(*) FILTER (WHERE payment_txn_success = 'N') AS failures,
  CAST(COUNT(*) FILTER (WHERE payment_txn_success = 'N') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS failure_rate
FROM order_lines WHERE payment_txn_success IN ('Y', 'N')
GROUP BY 1, 2
