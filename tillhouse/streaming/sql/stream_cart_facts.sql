WITH lines AS (
    SELECT *, [0, 0, 0, 5, 10, 15, 20][('0x' || md5('42:' || id)[:8])::bigint % 7 + 1] AS pct,
           printf('%.2f', price::double * pct / 100)::decimal(28,2) AS discount
    FROM {{cart_items}} JOIN dim_user USING (user_id) JOIN dim_product USING (product_id)
    WHERE id IS NOT NULL AND price IS NOT NULL
)
SELECT pos, item_index, id AS order_id, user_key, product_key, placed_at::date AS order_date, quantity,
       price::double AS unit_price, pct::double AS discount_pct, discount::double AS discount_amt,
       (price - discount)::double AS net_price, ((price - discount) * quantity)::double AS revenue
FROM lines
