SELECT customer_id,
  COUNT(DISTINCT order_id) AS orders,
  COUNT(*) FILTER (WHERE payment_txn_success = 'Y') AS paid_lines,
  CAST(SUM(qty) FILTER (WHERE payment_txn_success = 'Y') AS BIGINT) AS qty,
  CAST(ROUND(SUM(qty * price) FILTER (WHERE payment_txn_success = 'Y'), 2) AS DECIMAL(38,2)) AS sales,
  MIN(order_date) AS first_order_date,
  MAX(order_date) AS last_order_date
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
