SELECT country, website, COUNT(*) AS transactions
FROM order_lines
WHERE payment_txn_success = 'N'
GROUP BY country, website
ORDER BY transactions DESC, country ASC NULLS FIRST, website ASC NULLS FIRST
LIMIT 15
