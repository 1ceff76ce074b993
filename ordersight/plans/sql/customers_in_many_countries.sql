SELECT customer_id, COUNT(DISTINCT country) AS countries,
  COUNT(DISTINCT customer_name) AS names, COUNT(*) AS lines
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING COUNT(DISTINCT country) > 1 OR COUNT(DISTINCT customer_name) > 1
