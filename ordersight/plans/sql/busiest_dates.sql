SELECT order_date, COUNT(product_name) AS transactions
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY order_date
ORDER BY transactions DESC, order_date ASC NULLS FIRST
