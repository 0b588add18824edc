SELECT * EXCLUDE (item), item.product_id, coalesce(item.quantity, 1) AS quantity
FROM (SELECT * EXCLUDE (products), unnest(range(len(products)))::int AS item_index, unnest(products) AS item FROM raw_carts)
