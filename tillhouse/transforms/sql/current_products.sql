FROM {{fitting_products}} QUALIFY pos = max(pos) OVER (PARTITION BY product_id)
