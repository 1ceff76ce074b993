WITH RECURSIVE b AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE payment_txn_success = 'Y' AND order_id IS NOT NULL AND product_id IS NOT NULL
), n AS (
  SELECT COUNT(DISTINCT order_id) AS baskets FROM b
), sets(order_id, items, last_item) AS (
  SELECT order_id, [product_id], product_id FROM b
  UNION ALL
  SELECT s.order_id, list_append(s.items, b.product_id), b.product_id
  FROM sets s JOIN b ON b.order_id = s.order_id AND b.product_id > s.last_item
)
SELECT items, CAST(len(items) AS INTEGER) AS size, COUNT(*) AS orders
FROM sets
GROUP BY items
HAVING COUNT(*) >= (SELECT CEIL(0.005 * baskets) FROM n)
