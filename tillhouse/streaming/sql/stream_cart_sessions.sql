WITH marked AS (
    SELECT *, coalesce(placed_at - lag(placed_at) OVER (PARTITION BY user_id ORDER BY placed_at) > INTERVAL 30 MINUTES, true) AS opens
    FROM raw_carts WHERE user_id IS NOT NULL AND placed_at IS NOT NULL
)
SELECT user_id, min(placed_at) AS session_start, max(placed_at) AS session_end, count(*) AS carts,
       coalesce(sum(len(products)), 0)::bigint AS items
FROM (SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY placed_at) AS session_no FROM marked)
GROUP BY user_id, session_no
