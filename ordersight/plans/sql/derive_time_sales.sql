SELECT country, order_time, CAST(SUM(qty * price) AS DECIMAL(38,2)) AS sales
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY country, order_time
