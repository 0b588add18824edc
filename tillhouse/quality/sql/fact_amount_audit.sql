WITH tests AS (
    SELECT order_line_id, unnest(['discount_amt', 'net_price', 'revenue']) AS column_name,
           unnest([discount_amt, net_price, revenue]) AS stored_value,
           unnest([printf('%.2f', unit_price::double * discount_pct::double / 100)::decimal(18,2),
                   unit_price - discount_amt, net_price * quantity]) AS expected_value
    FROM fact_orders
)
SELECT * REPLACE (stored_value::double AS stored_value, expected_value::double AS expected_value)
FROM tests
WHERE expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value
