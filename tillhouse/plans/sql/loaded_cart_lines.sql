-- The fitting lines that the carts give against the dim_user and dim_product in scope, numbered from 1.
WITH priced AS (
    SELECT order_id, item_index, date_key, user_key, product_key, order_date, quantity, discount_pct,
           price::decimal(18,2) AS unit_price,
           printf('%.2f', price::double * discount_pct / 100)::decimal(18,2) AS discount_amt,
           unit_price - discount_amt AS net_price, net_price::decimal(28,2) * quantity AS revenue
    FROM {{number_cart_orders}} JOIN {{cart_items}} USING (pos) JOIN dim_product USING (product_id)
)
SELECT row_number() OVER (ORDER BY order_id, item_index) AS order_line_id, order_id, date_key, user_key, product_key,
       order_date, quantity::smallint AS quantity, unit_price::double AS unit_price, discount_pct::double AS discount_pct,
       discount_amt::double AS discount_amt, net_price::double AS net_price, revenue::double AS revenue
FROM priced
WHERE quantity BETWEEN -32768 AND 32767 AND abs(revenue) < 10000000000
