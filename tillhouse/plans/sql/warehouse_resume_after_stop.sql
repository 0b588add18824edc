WITH counts AS (
    SELECT table_name, "rows" AS rows_before,
           CASE table_name
               WHEN 'dim_date' THEN (SELECT count(*) FROM {{load_date_dimension}})
               WHEN 'dim_user' THEN (SELECT count(*) FROM {{upsert_users}})
               WHEN 'dim_product' THEN (SELECT count(*) FROM {{upsert_products}})
               ELSE "rows" + (SELECT count(*) FROM {{warehouse_incremental_load}})
           END AS rows_after
    FROM {{warehouse_row_counts}}
)
SELECT *, rows_after AS distinct_keys FROM counts
