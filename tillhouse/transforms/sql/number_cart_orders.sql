WITH headers AS (
    SELECT pos, row_number() OVER (ORDER BY pos) AS order_id, user_key,
           DATE '2023-01-01' + floor(slot::double / slots * 1168)::int AS order_date
    FROM {{cart_slots}} JOIN dim_user USING (user_id)
)
SELECT *, strftime(order_date, '%Y%m%d')::bigint AS date_key,
       [0, 0, 0, 5, 10, 15, 20][('0x' || md5('42:' || order_id)[:8])::bigint % 7 + 1] AS discount_pct
FROM headers
