WITH timed AS (
  SELECT *, CASE
      WHEN regexp_full_match(order_time, '(0?[1-9]|1[0-2]):[0-5][0-9](:[0-5][0-9])? [AaPp][Mm]')
        THEN CAST(split_part(order_time, ':', 1) AS INTEGER) % 12 * 60 + CAST(substr(split_part(order_time, ':', 2), 1, 2) AS INTEGER)
             + CASE WHEN upper(right(order_time, 2)) = 'PM' THEN 720 ELSE 0 END
      WHEN regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
        THEN CAST(split_part(order_time, ':', 1) AS INTEGER) * 60 + CAST(substr(split_part(order_time, ':', 2), 1, 2) AS INTEGER)
    END AS minute
  FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), answers AS (
  SELECT customer_id, order_date, product_id, MAX(minute) AS last_paid
  FROM timed WHERE payment_txn_success = 'Y' GROUP BY ALL
)
SELECT customer_id, order_date, COUNT(*) AS failures, COUNT(*) FILTER (WHERE minute <= last_paid) AS retried
FROM timed LEFT JOIN answers USING (customer_id, order_date, product_id)
WHERE payment_txn_success = 'N' GROUP BY customer_id, order_date
