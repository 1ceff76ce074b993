SELECT decode(key) AS key, NULLIF(decode(value), '') AS value FROM order_messages
