SELECT product_category,
  CASE WHEN price = 0 THEN 'free'
       WHEN price > 0 AND price < 1 THEN 'under_dollar'
       WHEN price >= 1 THEN 'dollar_plus'
       WHEN price < 0 THEN 'negative' END AS price_band,
  COUNT(*) AS lines,
  CAST(SUM(qty) AS BIGINT) AS qty,
  CAST(ROUND(SUM(qty * price), 2) AS DECIMAL(38,2)) AS sales
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY 1, 2
