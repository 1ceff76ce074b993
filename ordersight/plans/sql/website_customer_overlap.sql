WITH b AS (
  SELECT DISTINCT customer_id, website FROM order_lines
  WHERE payment_txn_success = 'Y' AND customer_id IS NOT NULL AND website IS NOT NULL
)
SELECT x.website AS website_a, y.website AS website_b, COUNT(*) AS customers
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.website < y.website
GROUP BY 1, 2
