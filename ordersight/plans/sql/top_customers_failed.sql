SELECT customer_id, customer_name, country, COUNT(*) AS transactions
FROM order_lines
WHERE payment_txn_success = 'N'
GROUP BY customer_id, customer_name, country
ORDER BY transactions DESC, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 10
