WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM order_lines
  WHERE payment_txn_success = 'Y' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (
  SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY 1
)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS month_offset,
  COUNT(*) AS customers
FROM a JOIN c USING (customer_id)
GROUP BY 1, 2
