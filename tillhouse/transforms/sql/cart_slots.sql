-- Each cart's date slot, which copies share, and the number of slots.
SELECT pos, user_id, min(rank) OVER (PARTITION BY id, user_id, placed_at, products) AS slot, count(*) OVER () AS slots
FROM (SELECT *, row_number() OVER (ORDER BY pos) - 1 AS rank FROM raw_carts)
