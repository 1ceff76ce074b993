WITH used AS (
  SELECT product_category, product_name, qty, date_trunc('month', order_date) AS m FROM order_lines
  WHERE payment_txn_success = 'Y' AND product_name IS NOT NULL AND product_category IS NOT NULL AND order_date IS NOT NULL
), months AS (
  SELECT UNNEST(generate_series((SELECT MIN(m) FROM used), (SELECT MAX(m) FROM used), INTERVAL 1 MONTH)) AS m
), products AS (
  SELECT DISTINCT product_category, product_name FROM used
), sold AS (
  SELECT product_category, product_name, m, SUM(COALESCE(qty, 0)) AS units FROM used GROUP BY ALL
), monthly AS (
  SELECT p.*, months.m, COALESCE(units, 0) AS units
  FROM products p CROSS JOIN months LEFT JOIN sold s ON s.product_category = p.product_category AND s.product_name = p.product_name AND s.m = months.m
), moves AS (
  SELECT *, SIGN(units - LAG(units) OVER (PARTITION BY product_category, product_name ORDER BY m)) AS move FROM monthly
)
SELECT x.product_category, x.product_name AS product_a, y.product_name AS product_b,
  COUNT(*) FILTER (x.move * y.move < 0) AS opposite_months, COUNT(*) FILTER (x.move * y.move > 0) AS same_months
FROM moves x JOIN moves y ON x.product_category = y.product_category AND x.m = y.m AND x.product_name < y.product_name
WHERE x.move <> 0 AND y.move <> 0
GROUP BY 1, 2, 3
HAVING COUNT(*) FILTER (x.move * y.move < 0) > COUNT(*) FILTER (x.move * y.move > 0)
