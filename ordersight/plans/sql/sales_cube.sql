WITH lines AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, product_category, website, customer_id, qty, price
  FROM order_lines WHERE payment_txn_success = 'Y'
)
SELECT CAST(GROUPING(order_year, country, product_category, website) AS INTEGER) AS level,
       order_year, country, product_category, website,
       CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(qty) AS BIGINT) AS qty, COUNT(*) AS transactions, COUNT(DISTINCT customer_id) AS customers
FROM lines GROUP BY CUBE (order_year, country, product_category, website)
