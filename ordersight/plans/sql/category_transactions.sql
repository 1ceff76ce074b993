SELECT product_category, COUNT(*) AS transactions
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY product_category
ORDER BY transactions ASC, product_category ASC NULLS FIRST
LIMIT 10
