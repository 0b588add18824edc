SELECT table_name, if(id IS NULL, 'null_key', 'repeated_key') AS rule, id,
       count(*) AS records, min(pos) AS first_pos, max(pos) AS last_pos
FROM (SELECT 'raw_users' AS table_name, id, pos FROM raw_users UNION ALL SELECT 'raw_products', id, pos FROM raw_products)
GROUP BY table_name, id
HAVING id IS NULL OR records > 1
