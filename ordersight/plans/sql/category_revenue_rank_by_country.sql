WITH t AS (
  SELECT country, product_category, CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales
  FROM order_lines WHERE payment_txn_success = 'Y'
  GROUP BY 1, 2
)
SELECT country, product_category, sales,
  CAST(DENSE_RANK() OVER (PARTITION BY country ORDER BY sales DESC NULLS LAST) AS INTEGER) AS rank
FROM t
