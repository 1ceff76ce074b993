WITH m AS (
  SELECT "partition", "offset", "timestamp",
    LAG("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev_ts
  FROM order_messages
)
SELECT "partition", COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
  MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp,
  COUNT(*) FILTER (WHERE "timestamp" < prev_ts) AS out_of_order
FROM m GROUP BY "partition"
