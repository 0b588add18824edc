-- The staged lines that an append accepts, as stored. Which line id each of them gets is open.
SELECT order_id, date_key, user_key, product_key, order_date, quantity::smallint AS quantity,
       COLUMNS('^(unit_price|discount_pct|discount_amt|net_price|revenue)$')::varchar::decimal(12,2)::double
FROM {{staged_line_misfits}}
WHERE (unfit.quantity OR unfit.unit_price OR unfit.discount_pct OR unfit.discount_amt OR unfit.net_price OR unfit.revenue) IS NOT TRUE
  AND (date_key IS NULL OR date_key IN (SELECT date_key FROM dim_date))
  AND (user_key IS NULL OR user_key IN (SELECT user_key FROM dim_user))
  AND (product_key IS NULL OR product_key IN (SELECT product_key FROM dim_product))
