WITH r AS (
  SELECT * FROM order_lines
  WHERE payment_txn_success = 'Y' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (
  SELECT customer_id, MAX(order_date) AS last_paid_date, COUNT(DISTINCT order_id) AS orders,
    CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales
  FROM r GROUP BY customer_id
)
SELECT customer_id, last_paid_date,
  CAST(date_diff('day', last_paid_date, (SELECT MAX(order_date) FROM r)) AS INTEGER) AS days_inactive,
  orders, sales
FROM c
WHERE date_diff('day', last_paid_date, (SELECT MAX(order_date) FROM r)) > 90
