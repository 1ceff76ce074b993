WITH b AS (
  SELECT DISTINCT order_id, product_category FROM order_lines
  WHERE payment_txn_success = 'Y' AND order_id IS NOT NULL AND product_category IS NOT NULL
)
SELECT x.product_category AS category_a, y.product_category AS category_b, COUNT(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_category < y.product_category
GROUP BY 1, 2
