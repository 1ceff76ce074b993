WITH paid AS (
  SELECT DISTINCT order_id, customer_id, product_id FROM order_lines WHERE payment_txn_success = 'Y'
), baskets AS (
  SELECT DISTINCT order_id, product_id FROM paid WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), together AS (
  SELECT x.product_id AS q, y.product_id AS p, COUNT(*) AS orders
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id
  GROUP BY 1, 2
), bought AS (
  SELECT DISTINCT customer_id, product_id FROM paid WHERE customer_id IS NOT NULL
), scores AS (
  SELECT b.customer_id, t.p AS product_id, SUM(t.orders) AS score
  FROM bought b JOIN together t ON t.q = b.product_id
  GROUP BY 1, 2
), ranked AS (
  SELECT s.*, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS place
  FROM scores s ANTI JOIN bought b USING (customer_id, product_id)
)
SELECT customer_id, CAST(place AS INTEGER) AS position, product_id, CAST(score AS BIGINT) AS score
FROM ranked WHERE place <= 5
