WITH time_sales AS (
  SELECT country, order_time, SUM(qty * price) AS sales
  FROM order_lines
  WHERE payment_txn_success = 'Y'
  GROUP BY country, order_time
), pm AS (
  SELECT country, CAST(ROUND(SUM(sales), 2) AS DECIMAL(38,2)) AS pm_sales
  FROM time_sales WHERE order_time LIKE '%PM' GROUP BY country
), am AS (
  SELECT country, CAST(ROUND(SUM(sales), 2) AS DECIMAL(38,2)) AS am_sales
  FROM time_sales WHERE order_time LIKE '%AM' GROUP BY country
)
SELECT pm.country, pm_sales, am_sales FROM pm JOIN am ON pm.country = am.country
