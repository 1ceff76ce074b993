SELECT order_id,
  COUNT(*) FILTER (WHERE payment_txn_success = 'Y') AS paid_lines,
  COUNT(*) FILTER (WHERE payment_txn_success = 'N') AS failed_lines,
  CAST(ROUND(SUM(qty * price) FILTER (WHERE payment_txn_success = 'Y'), 2) AS DECIMAL(38,2)) AS paid_sales,
  CAST(ROUND(SUM(qty * price) FILTER (WHERE payment_txn_success = 'N'), 2) AS DECIMAL(38,2)) AS failed_sales
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING COUNT(*) FILTER (WHERE payment_txn_success = 'Y') > 0 AND COUNT(*) FILTER (WHERE payment_txn_success = 'N') > 0
