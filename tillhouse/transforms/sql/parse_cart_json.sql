WITH items AS (
    SELECT response_id, item_index AS cart_index, element AS cart,
           unnest(range(json_array_length(element, '$.products')::bigint))::int AS position,
           unnest(json_extract(element, '$.products[*]')) AS item
    FROM {{response_elements}}
    WHERE endpoint = '/carts' AND json_type(element, '$.products') = 'ARRAY'
)
SELECT response_id, cart_index, position AS item_index,
       if(json_type(cart, '$.id') LIKE '%BIGINT', cart ->> '$.id', NULL)::bigint AS cart_id,
       if(json_type(cart, '$.userId') LIKE '%BIGINT', cart ->> '$.userId', NULL)::bigint AS user_id,
       try_cast(cart ->> '$.date' AS timestamptz) AT TIME ZONE 'UTC' AS placed_at,
       if(json_type(item, '$.productId') LIKE '%BIGINT', item ->> '$.productId', NULL)::bigint AS product_id,
       if(json_type(item, '$.quantity') LIKE '%BIGINT', item ->> '$.quantity', '1')::bigint AS quantity
FROM items
