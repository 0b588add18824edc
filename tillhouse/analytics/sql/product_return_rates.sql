WITH products AS (
    SELECT product_id, category,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::bigint AS units_bought,
           coalesce(-sum(quantity) FILTER (quantity < 0), 0)::bigint AS units_returned
    FROM fact_orders JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT *, units_returned / nullif(units_bought, 0) AS return_rate,
       sum(units_returned) OVER peers / nullif(sum(units_bought) OVER peers, 0) AS category_rate
FROM products
WINDOW peers AS (PARTITION BY category)
