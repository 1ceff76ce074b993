SELECT city AS City, country AS Country, SUM(qty)::BIGINT AS units, COUNT(DISTINCT order_id) AS orders
FROM order_lines WHERE payment_txn_success = 'Y' AND city IS NOT NULL
GROUP BY city, country
ORDER BY units DESC NULLS LAST, City ASC NULLS FIRST, Country ASC NULLS FIRST
LIMIT 20
