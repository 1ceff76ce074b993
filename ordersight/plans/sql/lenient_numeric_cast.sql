WITH raw AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v
  FROM order_messages
), split AS (
  SELECT *, CASE WHEN v IS NULL OR v = '' THEN NULL ELSE list_transform(
      regexp_extract_all(',' || v, ',("(?:[^"]|"")*"|[^,"]*)', 1),
      lambda x: CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) END AS f
  FROM raw
), texts AS (
  SELECT "partition", "offset", NULLIF(f[8], '') AS qty_text, NULLIF(f[9], '') AS price_text FROM split
)
SELECT "partition", "offset", qty_text,
  CASE WHEN regexp_full_match(trim(qty_text, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(qty_text, ' ') AS INTEGER) END AS qty,
  price_text,
  CASE WHEN regexp_full_match(trim(price_text, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(price_text, ' ') AS DECIMAL(10,2)) END AS price
FROM texts
