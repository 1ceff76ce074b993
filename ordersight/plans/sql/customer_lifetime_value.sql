WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
    COALESCE(SUM(qty * price), 0) AS s
  FROM order_lines
  WHERE payment_txn_success = 'Y' AND customer_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2
), c AS (
  SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY 1
), o AS (
  SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS month_offset,
    SUM(m.s) AS s, COUNT(*) AS active
  FROM m JOIN c USING (customer_id)
  GROUP BY 1, 2
), z AS (
  SELECT cohort_month, active AS size FROM o WHERE month_offset = 0
)
SELECT o.cohort_month, o.month_offset, CAST(z.size AS BIGINT) AS customers,
  CAST(SUM(o.s) OVER (PARTITION BY o.cohort_month ORDER BY o.month_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_sales,
  CAST(SUM(o.s) OVER (PARTITION BY o.cohort_month ORDER BY o.month_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(z.size AS DOUBLE) AS sales_per_customer
FROM o JOIN z USING (cohort_month)
