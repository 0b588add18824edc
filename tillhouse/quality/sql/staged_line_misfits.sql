-- Each staged line, with a flag per limited column that it doesn't fit.
SELECT *, {
    quantity: quantity NOT BETWEEN -32768 AND 32767,
    unit_price: unit_price IS NOT NULL AND try_cast(unit_price::varchar AS decimal(10,2)) IS NULL,
    discount_pct: abs(discount_pct) >= 1000,
    discount_amt: discount_amt IS NOT NULL AND try_cast(discount_amt::varchar AS decimal(10,2)) IS NULL,
    net_price: net_price IS NOT NULL AND try_cast(net_price::varchar AS decimal(10,2)) IS NULL,
    revenue: revenue IS NOT NULL AND try_cast(revenue::varchar AS decimal(12,2)) IS NULL
} AS unfit
FROM fact_orders_staging
