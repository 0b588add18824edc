"""Read-only audits of stored order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import discount_amount, money_sum
from tillhouse.schemas import FACT_ORDERS


def find_mispriced_amounts(facts: DataFrame) -> DataFrame:
    """Return each stored amount that differs from its recomputed value. Checks with a null input are skipped."""
    expected_discount = discount_amount(F.col("unit_price"), F.col("discount_pct"))
    return (
        facts.withColumn("expected_discount", expected_discount)
        .selectExpr(
            "order_line_id",
            """stack(3,
                'discount_amt', discount_amt::decimal(12,2), expected_discount::decimal(18,2),
                'net_price', net_price::decimal(12,2), (unit_price - discount_amt)::decimal(18,2),
                'revenue', revenue::decimal(12,2), (net_price * quantity)::decimal(18,2)
            ) AS (column_name, stored_value, expected_value)""",
        )
        .filter(
            "expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value"
        )
    )


def repeated_lines(facts: DataFrame) -> DataFrame:
    """Return groups of duplicates that differ only in line id, e.g. after a rerun, with their overstated revenue."""
    return (
        facts.groupBy(
            *(name for name in FACT_ORDERS.columns if name != FACT_ORDERS.key)
        )
        .agg(
            F.expr("min(order_line_id) AS first_line_id"),
            F.expr("max(order_line_id) AS last_line_id"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "first_line_id",
            "last_line_id",
            "order_id",
            "product_key",
            "copies",
            "revenue * (copies - 1) AS surplus_revenue",
        )
    )


def find_conflicting_orders(facts: DataFrame) -> DataFrame:
    """Return order ids shared by multiple customers or dates, which the reports count as a single order.

    Every load numbers its orders from 1, so appending a second load causes id collisions. A null customer
    or date is not a conflict in itself, but the line's other column is still compared. `purchases` counts
    the distinct (customer, date) pairs, including those with nulls.
    """
    purchases = (
        facts.filter("order_id IS NOT NULL")
        .groupBy("order_id", "user_key", "order_date")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return (
        purchases.groupBy("order_id")
        .agg(
            F.expr("count(*) AS purchases"),
            F.expr("(min(user_key) != max(user_key)) IS TRUE AS several_customers"),
            F.expr("min(order_date) AS first_date"),
            F.expr("max(order_date) AS last_date"),
            F.expr("sum(revenue) AS revenue"),
        )
        .filter("several_customers OR first_date != last_date")
    )
