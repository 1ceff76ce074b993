SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
  MIN(price) AS min_price, MAX(price) AS max_price, COUNT(*) AS lines
FROM order_lines
WHERE payment_txn_success = 'Y' AND price IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
