WITH totals AS (
  SELECT country, product_name, CAST(SUM(qty) AS BIGINT) AS qty
  FROM order_lines
  WHERE payment_txn_success = 'Y'
  GROUP BY country, product_name
), best AS (
  SELECT country, MAX(qty) AS qty FROM totals GROUP BY country
)
SELECT t.country, t.product_name, t.qty
FROM totals t JOIN best b ON t.country IS NOT DISTINCT FROM b.country AND t.qty = b.qty
ORDER BY t.qty ASC NULLS FIRST, t.country ASC NULLS FIRST, t.product_name ASC NULLS FIRST
