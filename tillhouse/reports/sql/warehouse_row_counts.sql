FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('dim_user', (SELECT count(*) FROM dim_user)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('fact_orders', (SELECT count(*) FROM fact_orders))
) AS counts(table_name, "rows")
