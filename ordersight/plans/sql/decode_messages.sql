SELECT decode(key) AS key, decode(value) AS value FROM order_messages
