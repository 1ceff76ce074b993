WITH cheap AS (
  SELECT website, CAST(SUM(qty) AS BIGINT) AS under_dollar_qty FROM order_lines
  WHERE price > 0.00 AND price < 1.00 AND payment_txn_success = 'Y' GROUP BY website
), free AS (
  SELECT website, CAST(SUM(qty) AS BIGINT) AS free_qty FROM order_lines
  WHERE price = 0 AND payment_txn_success = 'Y' GROUP BY website
), total AS (
  SELECT website, CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS total_sales
  FROM order_lines GROUP BY website
)
SELECT total.website, total_sales, under_dollar_qty, free_qty
FROM cheap JOIN free ON cheap.website = free.website JOIN total ON cheap.website = total.website
