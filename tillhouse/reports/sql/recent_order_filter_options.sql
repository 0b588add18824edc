WITH recent AS {{recent_orders}}
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY value))::int AS place
FROM (SELECT 'category' AS field, category AS value FROM recent UNION SELECT 'customer', customer FROM recent)
WHERE value IS NOT NULL
