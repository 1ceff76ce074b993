WITH v AS (
  SELECT lower(trim(country, ' ')) AS country_key, country, COUNT(*) AS lines
  FROM order_lines WHERE country IS NOT NULL
  GROUP BY 1, 2
)
SELECT country_key, country, lines FROM v
WHERE country_key IN (SELECT country_key FROM v GROUP BY country_key HAVING COUNT(*) > 1)
