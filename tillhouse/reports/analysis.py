"""The eight analysis reports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.totals import (
    aggregate_customer_sales,
    aggregate_lines,
    aggregate_product_sales,
)
from tillhouse.schemas import TABLES
from tillhouse.star import StarSchema


def monthly_revenue(star: StarSchema) -> DataFrame:
    """Return orders, units and revenue per calendar month, in chronological order."""
    month_columns = ("year", "month", "month_name")
    return (
        aggregate_lines(
            star.with_date(star.facts, *month_columns),
            *month_columns,
            means=["revenue"],
        )
        .selectExpr(
            *month_columns,
            "orders AS total_orders",
            "units AS units_sold",
            "revenue AS total_revenue",
            "avg_revenue AS avg_line_revenue",
        )
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def category_revenue(star: StarSchema) -> DataFrame:
    """Return sales per category, highest revenue first. An order counts once in each of its categories."""
    return (
        aggregate_lines(
            star.with_product(star.facts, "category", "rating"),
            "category",
            means=["unit_price", "rating"],
        )
        .selectExpr(
            "category",
            "orders",
            "units AS units_sold",
            "revenue AS total_revenue",
            "avg_unit_price AS avg_price",
            "avg_rating",
        )
        .orderBy(F.desc_nulls_first("total_revenue"))
    )


def product_revenue(star: StarSchema) -> DataFrame:
    """Return sales per product, highest revenue first."""
    return (
        aggregate_product_sales(
            star, "product_id", "title", "category", "price", "rating", "rating_count"
        )
        .withColumnsRenamed(
            {"revenue": "total_revenue", "avg_discount": "avg_discount_pct"}
        )
        .orderBy(F.desc_nulls_first("total_revenue"))
    )


def customer_summary(star: StarSchema) -> DataFrame:
    """Return sales per customer, highest lifetime value first."""
    customers = aggregate_customer_sales(
        star, "user_id", "customer_name", "email", "city"
    )
    return customers.orderBy(F.desc_nulls_first("lifetime_value"))


def discount_impact(star: StarSchema) -> DataFrame:
    """Return sales per discount level. Discount totals sum per-unit amounts; see `discount_cost` for the true cost."""
    return (
        aggregate_lines(star.facts, "discount_pct")
        .selectExpr(
            "discount_pct",
            "orders",
            "units AS units_sold",
            "discounts AS total_discount_given",
            "revenue AS net_revenue",
        )
        .orderBy(F.asc_nulls_last("discount_pct"))
    )


def best_rated_products(star: StarSchema) -> DataFrame:
    """Return products with sales, sorted by rating descending with unrated products first."""
    return (
        aggregate_product_sales(star, "title", "category", "rating", "rating_count")
        .drop("avg_discount")
        .withColumnRenamed("revenue", "total_revenue")
        .orderBy(F.desc_nulls_first("rating"))
    )


def yearly_revenue(star: StarSchema) -> DataFrame:
    """Return revenue and orders per year. Despite its name, `avg_order_revenue` is the average per order line."""
    return (
        aggregate_lines(star.with_date(star.facts, "year"), "year", means=["revenue"])
        .selectExpr(
            "year",
            "revenue AS total_revenue",
            "orders AS total_orders",
            "avg_revenue AS avg_order_revenue",
        )
        .orderBy(F.asc_nulls_last("year"))
    )


def warehouse_row_counts(star: StarSchema) -> DataFrame:
    """Return the row count of each of the four warehouse tables."""
    counts = (
        star.table(spec.name).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS rows"
        )
        for spec in TABLES
    )
    return reduce(DataFrame.union, counts)


REPORTS = (
    monthly_revenue,
    category_revenue,
    product_revenue,
    customer_summary,
    discount_impact,
    best_rated_products,
    yearly_revenue,
    warehouse_row_counts,
)
