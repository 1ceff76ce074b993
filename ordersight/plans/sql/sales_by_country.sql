SELECT country, CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY country
