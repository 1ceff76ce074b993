SELECT payment_type, failure_reason, COUNT(*) AS failures
FROM order_lines WHERE payment_txn_success = 'N'
GROUP BY 1, 2
ORDER BY failures DESC, payment_type ASC NULLS FIRST, failure_reason ASC NULLS FIRST
