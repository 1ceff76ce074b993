WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v
  FROM order_messages
), split AS (
  SELECT *, CASE WHEN v IS NULL OR v = '' THEN NULL ELSE list_transform(
      regexp_extract_all(',' || v, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) END AS f
  FROM raw
)
SELECT "partition", "offset", key,
  f[1] AS order_id, f[2] AS customer_id, f[3] AS customer_name, f[4] AS product_id, f[5] AS product_name, f[6] AS product_category, f[7] AS payment_type, f[8] AS qty, f[9] AS price, f[10] AS order_date, f[11] AS order_time, f[12] AS country, f[13] AS city, f[14] AS website, f[15] AS payment_txn_id, f[16] AS payment_txn_success, f[17] AS failure_reason,
  CASE WHEN f IS NOT NULL AND len(f) <> 17 THEN v END AS corrupt_record
FROM split
