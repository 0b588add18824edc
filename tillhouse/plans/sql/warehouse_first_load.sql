WITH dim_user AS {{build_user_dimension}}, dim_product AS {{build_product_dimension}}
FROM {{loaded_cart_lines}}
