SELECT order_hour, COUNT(product_name) AS transactions
FROM order_lines_yearly
WHERE payment_txn_success = 'Y'
GROUP BY order_hour
ORDER BY transactions DESC, order_hour ASC NULLS FIRST
