SELECT (row_number() OVER (ORDER BY revenue DESC NULLS FIRST, title, category, price, rating, rating_count))::int AS place, *
FROM {{product_ranking}}
QUALIFY place <= 10
