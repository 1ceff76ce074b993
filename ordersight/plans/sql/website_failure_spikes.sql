WITH d AS (
  SELECT website, order_date, COUNT(*) AS attempts,
    COUNT(*) FILTER (WHERE payment_txn_success = 'N') AS failures
  FROM order_lines
  WHERE payment_txn_success IN ('Y', 'N') AND website IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT website, order_date, attempts, failures,
    CAST(failures AS DOUBLE) / CAST(attempts AS DOUBLE) AS failure_rate,
    CAST(SUM(failures) OVER (PARTITION BY website) AS DOUBLE)
      / CAST(SUM(attempts) OVER (PARTITION BY website) AS DOUBLE) AS usual_rate
  FROM d
)
SELECT * FROM r
WHERE failures >= 3 AND failure_rate > usual_rate AND failure_rate >= 2.0 * usual_rate
