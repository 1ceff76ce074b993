WITH p AS (
  SELECT country, city, SUM(qty * price) AS s
  FROM order_lines WHERE payment_txn_success = 'Y'
  GROUP BY 1, 2
), r AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY country ORDER BY s DESC NULLS LAST, city ASC NULLS FIRST) AS rk,
    SUM(s) OVER (PARTITION BY country) AS total,
    COUNT(*) OVER (PARTITION BY country) AS cities
  FROM p
)
SELECT country, city AS top_city,
  CAST(ROUND(s, 2) AS DECIMAL(38,2)) AS top_city_sales,
  CAST(ROUND(total, 2) AS DECIMAL(38,2)) AS country_sales,
  CASE WHEN total <> 0 THEN CAST(s AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
  cities
FROM r WHERE rk = 1
