SELECT country, payment_type, COUNT(*) AS transactions
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY country, payment_type
ORDER BY country ASC NULLS FIRST, payment_type ASC NULLS FIRST
