WITH t AS (
  SELECT product_category, order_year, CAST(SUM(qty) AS BIGINT) AS qty
  FROM order_lines_yearly
  WHERE payment_txn_success = 'Y' AND order_year IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.product_category, a.order_year, a.qty, b.qty AS prev_qty, a.qty - b.qty AS change
FROM t a LEFT JOIN t b
  ON a.product_category IS NOT DISTINCT FROM b.product_category AND b.order_year = a.order_year - 1
