WITH recent AS {{recent_orders}}
SELECT 'all' AS selection, * FROM recent
UNION ALL SELECT 'category', * FROM recent WHERE category = 'Chef''S Tools'
UNION ALL SELECT 'customer', * FROM recent WHERE customer = 'guest checkout'
UNION ALL SELECT 'both', * FROM recent WHERE category = 'Chef''S Tools' AND customer = 'guest checkout'
