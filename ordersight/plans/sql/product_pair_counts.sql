WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE payment_txn_success = 'Y' AND order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
