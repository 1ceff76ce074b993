SELECT website, COUNT(*) AS transactions
FROM order_lines
WHERE payment_txn_success = 'Y'
GROUP BY website
ORDER BY transactions DESC, website ASC NULLS FIRST
LIMIT 15
