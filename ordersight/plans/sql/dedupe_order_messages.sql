WITH ranked AS (
  SELECT "partition", "offset", key, value,
    ROW_NUMBER() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS r
  FROM order_messages
  WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM ranked WHERE r = 1
UNION ALL
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value
FROM order_messages WHERE key IS NULL OR value IS NULL
