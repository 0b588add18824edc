WITH calendar AS {{load_date_dimension}}, inputs(step, table_name, incoming, sound, rows_if_loaded) AS (
    SELECT 1, 'dim_date', 1169::bigint, 1169::bigint, (SELECT count(*) FROM calendar)
    UNION ALL
    SELECT 2, 'dim_user', (SELECT count(*) FROM raw_users), count(*), (SELECT count(*) FROM {{upsert_users}})
    FROM {{fitting_users}} WHERE user_id IN (SELECT id FROM raw_users GROUP BY id HAVING count(*) = 1)
    UNION ALL
    SELECT 3, 'dim_product', (SELECT count(*) FROM raw_products), count(*), (SELECT count(*) FROM {{upsert_products}})
    FROM {{fitting_products}} WHERE product_id IN (SELECT id FROM raw_products GROUP BY id HAVING count(*) = 1)
    UNION ALL
    SELECT 4, 'fact_orders', (SELECT count(*) FROM fact_orders_staging), count(*), count(*) + (SELECT count(*) FROM fact_orders)
    FROM (WITH dim_date AS (FROM calendar) FROM {{accepted_staged_lines}})
), verdicts AS (
    SELECT *, min(step) FILTER (sound < incoming) OVER () AS first_rejected FROM inputs
)
SELECT table_name, incoming, incoming - sound AS offending,
       CASE WHEN step = first_rejected THEN 'rejected' WHEN step > first_rejected THEN 'skipped' ELSE 'loaded' END AS status,
       if(status = 'loaded', rows_if_loaded, "rows") AS rows_after
FROM verdicts JOIN {{warehouse_row_counts}} USING (table_name)
