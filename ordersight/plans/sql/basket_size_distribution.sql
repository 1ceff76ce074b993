WITH o AS (
  SELECT order_id, CAST(COUNT(DISTINCT product_id) AS INTEGER) AS basket_size, SUM(qty * price) AS s
  FROM order_lines
  WHERE payment_txn_success = 'Y' AND order_id IS NOT NULL
  GROUP BY order_id
)
SELECT basket_size, COUNT(*) AS orders,
  CAST(ROUND(SUM(s), 2) AS DECIMAL(38,2)) AS total_sales,
  CAST(SUM(s) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_sales
FROM o GROUP BY basket_size
