WITH p AS (
  SELECT country, payment_type, SUM(qty * price) AS s
  FROM order_lines WHERE payment_txn_success = 'Y' GROUP BY 1, 2
), c AS (
  SELECT country, SUM(s) AS cs FROM p GROUP BY 1
)
SELECT p.country, p.payment_type, CAST(ROUND(p.s, 2) AS DECIMAL(38,2)) AS sales,
  CASE WHEN c.cs <> 0 THEN CAST(p.s AS DOUBLE) / CAST(c.cs AS DOUBLE) END AS share
FROM p JOIN c ON p.country IS NOT DISTINCT FROM c.country
