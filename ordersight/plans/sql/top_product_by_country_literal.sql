WITH totals AS (
  SELECT country, product_name, CAST(SUM(qty) AS BIGINT) AS qty
  FROM order_lines
  WHERE payment_txn_success = 'Y'
  GROUP BY country, product_name
), best AS (
  SELECT country, MAX(qty) AS qty FROM totals GROUP BY country
)
SELECT b.country, t.product_name, b.qty
FROM best b JOIN totals t ON b.qty = t.qty
ORDER BY b.qty ASC
