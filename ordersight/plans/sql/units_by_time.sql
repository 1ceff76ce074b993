SELECT order_time, CAST(SUM(qty) AS BIGINT) AS qty
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY order_time
