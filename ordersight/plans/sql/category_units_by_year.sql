SELECT product_category, order_year, CAST(SUM(qty) AS BIGINT) AS qty
FROM order_lines_yearly
WHERE payment_txn_success = 'Y'
GROUP BY product_category, order_year
