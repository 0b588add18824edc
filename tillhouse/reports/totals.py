"""Sales aggregations shared by the reports.

Product and customer sales are pre-aggregated before the dimension join. This reduces the join input
from one row per order line to one per key, and removes skew from best sellers and the guest account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import exact_mean, money_sum
from tillhouse.operators.summary import summarize
from tillhouse.star import StarSchema


def aggregate_lines(
    lines: DataFrame, *keys: str, means: Sequence[str] = ()
) -> DataFrame:
    """Compute `orders`, `lines`, `units`, `revenue` and `discounts` by `keys`, plus `avg_<column>` for each of `means`.

    Spark prunes any measures that the caller doesn't select.
    """
    totals = {
        "lines": F.count("*"),
        "units": F.sum("quantity"),
        "revenue": money_sum("revenue"),
        "discounts": money_sum("discount_amt"),
        **{f"{column}_total": money_sum(column) for column in means},
        **{f"{column}_count": F.count(column) for column in means},
    }
    summary = summarize(lines, keys, distinct={"orders": "order_id"}, totals=totals)
    return summary.withColumns(
        {
            f"avg_{name}": exact_mean(f"{name}_total", f"{name}_count", 2)
            for name in means
        }
    )


def aggregate_by_product(facts: DataFrame) -> DataFrame:
    """Compute additive measures per `product_key`."""
    return facts.groupBy("product_key").agg(
        F.expr("sum(quantity) AS units_sold"),
        money_sum("revenue").alias("revenue"),
        F.expr("sum(discount_pct) AS discount_points"),
        F.expr("count(discount_pct) AS discount_lines"),
    )


def aggregate_product_sales(star: StarSchema, *attributes: str) -> DataFrame:
    """Compute `units_sold`, `revenue` and `avg_discount` by `attributes`, combining products with equal values."""
    return (
        star.with_product(aggregate_by_product(star.facts), *attributes)
        .groupBy(*attributes)
        .agg(
            F.expr("sum(units_sold) AS units_sold"),
            F.expr("sum(revenue) AS revenue"),
            exact_mean(F.sum("discount_points"), F.sum("discount_lines"), 1).alias(
                "avg_discount"
            ),
        )
    )


def aggregate_customer_sales(star: StarSchema, *attributes: str) -> DataFrame:
    """Return `attributes`, orders, units, lifetime value and first and last order dates per customer with sales."""
    totals = star.facts.groupBy("user_key").agg(
        F.expr("count(DISTINCT order_id) AS total_orders"),
        F.expr("sum(quantity) AS units_bought"),
        money_sum("revenue").alias("lifetime_value"),
        F.expr("min(order_date) AS first_order"),
        F.expr("max(order_date) AS last_order"),
    )
    return star.with_user(totals, *attributes).select(*attributes, *totals.columns[1:])
