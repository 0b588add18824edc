WITH counts AS (
    SELECT unnest(['Negative revenue rows', 'Zero quantity rows', 'Missing user keys', 'Missing product keys',
                   'Missing date keys']) AS check_name,
           unnest([count(*) FILTER (revenue < 0), count(*) FILTER (quantity = 0), count(*) - count(user_key),
                   count(*) - count(product_key), count(*) - count(date_key)]) AS violations
    FROM fact_orders_staging
)
SELECT *, if(violations > 0, 'WARN', 'OK') AS status FROM counts
