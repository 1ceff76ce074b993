WITH totals AS (
  SELECT order_year, product_name, CAST(SUM(qty) AS BIGINT) AS qty
  FROM order_lines_yearly
  WHERE payment_txn_success = 'Y' AND order_year IN (2018, 2019, 2020, 2021)
  GROUP BY order_year, product_name
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_year
                               ORDER BY qty DESC NULLS LAST, product_name ASC NULLS FIRST) AS r
  FROM totals
)
SELECT order_year, product_name, qty FROM ranked WHERE r <= 5
