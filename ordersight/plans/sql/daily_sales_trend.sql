SELECT order_date,
  CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales,
  CAST(SUM(qty) AS BIGINT) AS qty,
  COUNT(*) AS transactions
FROM order_lines WHERE payment_txn_success = 'Y'
GROUP BY order_date
ORDER BY order_date ASC NULLS FIRST
