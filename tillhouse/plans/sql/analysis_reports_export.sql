SELECT 'monthly_revenue' AS report, count(*) AS row_count, sum(total_revenue::decimal(38,2))::double AS revenue FROM {{monthly_revenue}}
UNION ALL SELECT 'category_revenue', count(*), sum(total_revenue::decimal(38,2)) FROM {{category_revenue}}
UNION ALL SELECT 'product_revenue', count(*), sum(total_revenue::decimal(38,2)) FROM {{product_revenue}}
UNION ALL SELECT 'customer_summary', count(*), sum(lifetime_value::decimal(38,2)) FROM {{customer_summary}}
UNION ALL SELECT 'discount_impact', count(*), sum(net_revenue::decimal(38,2)) FROM {{discount_impact}}
UNION ALL SELECT 'best_rated_products', count(*), sum(total_revenue::decimal(38,2)) FROM {{best_rated_products}}
UNION ALL SELECT 'yearly_revenue', count(*), sum(total_revenue::decimal(38,2)) FROM {{yearly_revenue}}
UNION ALL SELECT 'warehouse_row_counts', 4, NULL
