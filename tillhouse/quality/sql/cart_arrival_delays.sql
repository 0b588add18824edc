SELECT date_trunc('month', fetched_at)::date AS arrival_month, count(*) AS carts,
       count(*) - count(placed_at) AS undated,
       count(*) FILTER (placed_at > fetched_at) AS clock_ahead,
       count(*) FILTER (fetched_at > placed_at + INTERVAL 1 DAY) AS later_than_1d,
       count(*) FILTER (fetched_at > placed_at + INTERVAL 7 DAYS) AS later_than_7d,
       count(*) FILTER (fetched_at > placed_at + INTERVAL 30 DAYS) AS later_than_30d
FROM raw_carts
GROUP BY 1
