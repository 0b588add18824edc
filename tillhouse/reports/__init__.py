"""The standard reports: eight for analysts, and the datasets behind the four dashboard pages.

All reports use inner joins, so months, products and customers without sales are omitted. Orders are
counted by distinct order id, monetary sums are exact, and averages are per order line. Null ordering
follows PostgreSQL: nulls first when descending and nulls last when ascending.
"""
