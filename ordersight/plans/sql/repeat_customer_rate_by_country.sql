WITH c AS (
  SELECT country, customer_id, COUNT(DISTINCT order_id) AS orders
  FROM order_lines
  WHERE payment_txn_success = 'Y' AND customer_id IS NOT NULL AND order_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT country, COUNT(*) AS customers,
  COUNT(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  CAST(COUNT(*) FILTER (WHERE orders >= 2) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS repeat_rate
FROM c GROUP BY country
