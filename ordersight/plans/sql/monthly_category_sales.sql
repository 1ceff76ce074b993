SELECT product_category, CAST(date_trunc('month', order_date) AS DATE) AS month,
  CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales,
  CAST(SUM(qty) AS BIGINT) AS qty
FROM order_lines WHERE payment_txn_success = 'Y'
GROUP BY 1, 2
