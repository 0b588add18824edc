SELECT if(negative_revenue + zero_quantity + missing_user_keys + missing_product_keys + missing_date_keys = 0, 'OK', 'WARN') AS status, *
FROM (
    SELECT count(*) FILTER (revenue < 0) AS negative_revenue, count(*) FILTER (quantity = 0) AS zero_quantity,
           count(*) - count(user_key) AS missing_user_keys, count(*) - count(product_key) AS missing_product_keys,
           count(*) - count(date_key) AS missing_date_keys, count(*) AS line_items, count(DISTINCT order_id) AS orders,
           count(DISTINCT user_key) AS users, count(DISTINCT product_key) AS products,
           coalesce(sum(revenue::decimal(18,2)), 0)::double AS total_revenue,
           sum(revenue::decimal(18,2)) / count(DISTINCT order_id) AS avg_order_value,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM {{warehouse_incremental_load}}
), (
    SELECT count(*) AS dates_added FROM {{load_date_dimension}} ANTI JOIN dim_date USING (date_key)
), (
    SELECT count(*) FILTER (action = 'inserted') AS users_inserted, count(*) FILTER (action = 'updated') AS users_updated
    FROM {{upsert_users}}
), (
    SELECT count(*) FILTER (action = 'inserted') AS products_inserted, count(*) FILTER (action = 'updated') AS products_updated
    FROM {{upsert_products}}
)
