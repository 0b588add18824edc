SELECT 'store_kpis' AS dataset, count(*) AS row_count, sum(total_revenue::decimal(38,2))::double AS revenue FROM {{store_kpis}}
UNION ALL SELECT 'revenue_trend', count(*), sum(revenue::decimal(38,2)) FROM {{revenue_trend}}
UNION ALL SELECT 'category_performance', count(*), sum(revenue::decimal(38,2)) FROM {{category_performance}}
UNION ALL SELECT 'product_ranking', count(*), sum(revenue::decimal(38,2)) FROM {{product_ranking}}
UNION ALL SELECT 'customer_values', count(*), sum(lifetime_value::decimal(38,2)) FROM {{customer_values}}
UNION ALL SELECT 'recent_orders', count(*), sum(revenue::decimal(38,2)) FROM {{recent_orders}}
UNION ALL SELECT 'discount_analysis', count(*), sum(net_revenue::decimal(38,2)) FROM {{discount_analysis}}
UNION ALL SELECT 'rating_vs_revenue', count(*), sum(revenue::decimal(38,2)) FROM {{rating_vs_revenue}}
UNION ALL SELECT 'customer_kpis', 1, NULL
