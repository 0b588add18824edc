WITH one_run AS (
    SELECT count(*) AS lines, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::bigint AS units
    FROM {{warehouse_first_load}}
)
SELECT run_no, fact_mode, 1169::bigint AS date_rows,
       (SELECT count(*) FROM {{current_users}}) AS user_rows,
       (SELECT count(*) FROM {{current_products}}) AS product_rows,
       lines * copies AS fact_rows, lines * copies AS line_ids, orders, units * copies AS units
FROM one_run, (VALUES (1, 'append', 1), (2, 'append', 2), (3, 'overwrite', 1)) AS runs(run_no, fact_mode, copies)
