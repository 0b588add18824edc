WITH extracted AS {{extracted_elements}}, users AS (
    SELECT user_id, row_number() OVER (ORDER BY max(pos)) AS user_key
    FROM {{parse_user_json}} JOIN extracted USING (response_id, item_index)
    WHERE greatest(length(username) - 50, length(email) - 100, length(first_name) - 50, length(last_name) - 50,
                   length(phone) - 30, length(city) - 80, length(street) - 100, length(zipcode) - 20) <= 0
      AND greatest(abs(lat), abs(lng)) < 9999.9999995
    GROUP BY user_id
), products AS (
    SELECT product_id, row_number() OVER (ORDER BY max(pos)) AS product_key, arg_max(price, pos) AS unit_price
    FROM {{parse_product_json}} JOIN extracted USING (response_id, item_index)
    WHERE greatest(length(title) - 200, length(category) - 80) <= 0 AND abs(price) < 1e8
      AND abs(coalesce(rating, 0)) < 99.95
    GROUP BY product_id
), headers AS (
    SELECT response_id, item_index AS cart_index, user_key, row_number() OVER (ORDER BY pos) AS order_id
    FROM extracted JOIN users ON (element -> '$.userId')::varchar = user_id::varchar
    WHERE endpoint = '/carts'
), lines AS (
    SELECT *, [0, 0, 0, 5, 10, 15, 20][('0x' || md5('42:' || order_id)[:8])::bigint % 7 + 1] AS discount_pct,
           unit_price::decimal(18,2) - printf('%.2f', unit_price * discount_pct / 100)::decimal(18,2) AS net_price
    FROM headers JOIN {{parse_cart_json}} USING (response_id, cart_index) JOIN products USING (product_id)
)
SELECT row_number() OVER (ORDER BY order_id, item_index) AS order_line_id, order_id, user_key, user_id,
       product_key, product_id, quantity::smallint AS quantity, unit_price
FROM lines
WHERE quantity BETWEEN -32768 AND 32767 AND abs(net_price * quantity) < 10000000000
