SELECT category, discount_pct::double AS discount_pct,
       sum(unit_price * quantity)::double AS gross_amount,
       sum(discount_amt * quantity)::double AS discount_cost,
       sum(discount_amt)::double AS reported_discount,
       sum(discount_amt * quantity - discount_amt)::double AS understated_by
FROM fact_orders JOIN dim_product USING (product_key)
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amt IS NOT NULL
GROUP BY ALL
