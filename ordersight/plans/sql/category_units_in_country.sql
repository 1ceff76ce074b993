SELECT product_category, CAST(SUM(qty) AS BIGINT) AS qty
FROM order_lines
WHERE payment_txn_success = 'Y' AND country = 'China'
GROUP BY product_category
ORDER BY qty DESC NULLS LAST, product_category ASC NULLS FIRST
