WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v
  FROM order_messages
), split AS (
  SELECT *, CASE WHEN v IS NULL OR v = '' THEN NULL ELSE list_transform(
      regexp_extract_all(',' || v, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) END AS f
  FROM raw
), trimmed AS (
  SELECT "partition", "offset", "timestamp", key, v, f,
    NULLIF(trim(f[1], ' '), '') AS t_order_id,
    NULLIF(trim(f[2], ' '), '') AS t_customer_id,
    NULLIF(trim(f[3], ' '), '') AS t_customer_name,
    NULLIF(trim(f[4], ' '), '') AS t_product_id,
    NULLIF(trim(f[5], ' '), '') AS t_product_name,
    NULLIF(trim(f[6], ' '), '') AS t_product_category,
    NULLIF(trim(f[7], ' '), '') AS t_payment_type,
    NULLIF(trim(f[8], ' '), '') AS t_qty,
    NULLIF(trim(f[9], ' '), '') AS t_price,
    NULLIF(trim(f[10], ' '), '') AS t_order_date,
    NULLIF(trim(f[11], ' '), '') AS t_order_time,
    NULLIF(trim(f[12], ' '), '') AS t_country,
    NULLIF(trim(f[13], ' '), '') AS t_city,
    NULLIF(trim(f[14], ' '), '') AS t_website,
    NULLIF(trim(f[15], ' '), '') AS t_payment_txn_id,
    NULLIF(trim(f[16], ' '), '') AS t_payment_txn_success,
    NULLIF(trim(f[17], ' '), '') AS t_failure_reason
  FROM split
), typed AS (
  SELECT "partition", "offset", "timestamp", key, v, f,
    CASE WHEN regexp_full_match(t_order_id, '[+-]?[0-9]+') THEN TRY_CAST(t_order_id AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(t_customer_id, '[+-]?[0-9]+') THEN TRY_CAST(t_customer_id AS BIGINT) END AS customer_id,
    t_customer_name AS customer_name,
    CASE WHEN regexp_full_match(t_product_id, '[+-]?[0-9]+') THEN TRY_CAST(t_product_id AS BIGINT) END AS product_id,
    t_product_name AS product_name,
    t_product_category AS product_category,
    t_payment_type AS payment_type,
    CASE WHEN regexp_full_match(t_qty, '[+-]?[0-9]+') THEN TRY_CAST(t_qty AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(t_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t_price AS DECIMAL(10,2)) END AS price,
    CASE WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(t_order_date AS DATE) END AS order_date,
    t_order_time AS order_time,
    t_country AS country,
    t_city AS city,
    t_website AS website,
    t_payment_txn_id AS payment_txn_id,
    t_payment_txn_success AS payment_txn_success,
    t_failure_reason AS failure_reason
  FROM trimmed
), cleaned AS (
  SELECT *,
    CASE WHEN v IS NULL OR v = '' THEN 'empty_value' WHEN len(f) <> 17 THEN 'field_count'
         WHEN order_id IS NULL THEN 'null_order_id'
         WHEN customer_id IS NULL THEN 'null_customer_id'
         WHEN customer_name IS NULL THEN 'null_customer_name'
         WHEN product_id IS NULL THEN 'null_product_id'
         WHEN product_name IS NULL THEN 'null_product_name'
         WHEN product_category IS NULL THEN 'null_product_category'
         WHEN payment_type IS NULL THEN 'null_payment_type'
         WHEN qty IS NULL THEN 'null_qty'
         WHEN price IS NULL THEN 'null_price'
         WHEN order_date IS NULL THEN 'null_order_date'
         WHEN order_time IS NULL THEN 'null_order_time'
         WHEN country IS NULL THEN 'null_country'
         WHEN city IS NULL THEN 'null_city'
         WHEN website IS NULL THEN 'null_website'
         WHEN payment_txn_id IS NULL THEN 'null_payment_txn_id'
         WHEN payment_txn_success IS NULL THEN 'null_payment_txn_success'
    END AS reject_reason
  FROM typed
), accepted AS (
  SELECT * FROM cleaned WHERE reject_reason IS NULL
)
SELECT "partition", "offset", order_id, customer_id, customer_name, product_id, product_name, product_category, payment_type, qty, price, order_date, order_time, country, city, website, payment_txn_id, payment_txn_success, failure_reason FROM accepted
