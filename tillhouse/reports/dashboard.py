"""The datasets behind the dashboard's overview, product, customer and order pages."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import exact_mean
from tillhouse.functions.dates import period_label
from tillhouse.reports import analysis
from tillhouse.reports.totals import (
    aggregate_customer_sales,
    aggregate_lines,
    aggregate_product_sales,
)
from tillhouse.star import StarSchema

RECENT_LINES = 200
NO_FILTER = "All"

# Columns to display for each dataset, mapped to their labels.
DISPLAY_LABELS = {
    "category_performance": {
        "category": "Category",
        "orders": "Orders",
        "units_sold": "Units Sold",
        "revenue": "Revenue ($)",
        "avg_rating": "Avg Rating",
    },
    "product_ranking": {
        "title": "Product",
        "category": "Category",
        "price": "Price ($)",
        "rating": "Rating",
        "rating_count": "Reviews",
        "units_sold": "Units Sold",
        "revenue": "Revenue ($)",
        "avg_discount": "Avg Discount %",
    },
    "customer_values": {
        "customer_name": "Name",
        "email": "Email",
        "city": "City",
        "total_orders": "Orders",
        "units_bought": "Units",
        "lifetime_value": "LTV ($)",
        "last_order": "Last Order",
    },
    "recent_orders": {
        "order_id": "Order ID",
        "order_date": "Date",
        "customer": "Customer",
        "product": "Product",
        "category": "Category",
        "quantity": "Qty",
        "unit_price": "Unit Price",
        "discount_pct": "Discount %",
        "revenue": "Revenue ($)",
    },
}

_DISPLAY_RANKING = {
    "category_performance": "revenue",
    "product_ranking": "revenue",
    "customer_values": "lifetime_value",
}

_PRODUCT_ATTRIBUTES = ("title", "category", "price", "rating", "rating_count")


def to_display_table(df: DataFrame, name: str) -> DataFrame:
    """Select and label columns per `DISPLAY_LABELS`. Ranked datasets are re-sorted, as file read order is arbitrary."""
    labels = DISPLAY_LABELS[name]
    if name in _DISPLAY_RANKING:
        df = df.orderBy(F.desc_nulls_first(_DISPLAY_RANKING[name]))
    return df.select(*labels).toDF(*labels.values())


def store_kpis(star: StarSchema) -> DataFrame:
    """Return KPIs over all order lines, even those with no dimension match. Discounts are per-unit amounts."""
    return aggregate_lines(star.facts, means=["revenue"]).selectExpr(
        "orders AS total_orders",
        "coalesce(lines, 0) AS total_line_items",
        "revenue AS total_revenue",
        "avg_revenue AS avg_line_revenue",
        "discounts AS total_discounts",
    )


def revenue_trend(star: StarSchema) -> DataFrame:
    """Return monthly revenue and orders with period labels, in chronological order."""
    return (
        analysis.monthly_revenue(star)
        .withColumn("period", period_label(F.col("year"), F.col("month")))
        .selectExpr(
            "year",
            "month",
            "month_name",
            "period",
            "total_revenue AS revenue",
            "total_orders AS orders",
        )
    )


def category_performance(star: StarSchema) -> DataFrame:
    """Return sales per category, highest revenue first."""
    return (
        analysis.category_revenue(star)
        .drop("avg_price")
        .withColumnRenamed("total_revenue", "revenue")
    )


def category_share(star: StarSchema) -> DataFrame:
    """Return each category's share of the revenue across all categories, or null if that total is 0."""
    categories = aggregate_product_sales(star, "category").select("category", "revenue")
    total_revenue = categories.selectExpr("double(sum(revenue))").scalar()
    return categories.withColumn("share", F.try_divide("revenue", total_revenue))


def product_ranking(star: StarSchema) -> DataFrame:
    """Return product sales, highest revenue first. Ids are omitted, so products with equal attributes are combined."""
    return aggregate_product_sales(star, *_PRODUCT_ATTRIBUTES).orderBy(
        F.desc_nulls_first("revenue")
    )


def top_products(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue, with their rank in `place`. Product attributes break ties."""
    sort_order = [
        F.desc_nulls_first("revenue"),
        *map(F.asc_nulls_last, _PRODUCT_ATTRIBUTES),
    ]
    top_sellers = (
        aggregate_product_sales(star, *_PRODUCT_ATTRIBUTES)
        .orderBy(sort_order)
        .limit(count)
    )
    return top_sellers.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def rating_vs_revenue(star: StarSchema) -> DataFrame:
    """Return the data points for the scatter chart of rating against revenue."""
    return aggregate_product_sales(star, "title", "category", "rating", "price").drop(
        "avg_discount"
    )


def customer_values(star: StarSchema) -> DataFrame:
    """Return sales and coordinates per customer, highest lifetime value first."""
    customers = aggregate_customer_sales(
        star, "user_id", "customer_name", "email", "city", "lat", "lng"
    )
    return customers.drop("first_order").orderBy(F.desc_nulls_first("lifetime_value"))


def customer_kpis(customers: DataFrame) -> DataFrame:
    """Aggregate `customer_values` into the customer count and the maximum and average lifetime value."""
    return customers.agg(
        F.expr("count(*) AS total_customers"),
        F.expr("max(lifetime_value) AS top_lifetime_value"),
        exact_mean(F.sum("lifetime_value"), F.count("lifetime_value"), 2).alias(
            "avg_lifetime_value"
        ),
    )


def customer_locations(star: StarSchema) -> DataFrame:
    """Return map points for customers with sales and valid coordinates, including the default (0, 0)."""
    return (
        aggregate_customer_sales(star, "lat", "lng", "customer_name")
        .filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
        .selectExpr(
            "lat AS latitude", "lng AS longitude", "customer_name", "lifetime_value"
        )
    )


def discount_analysis(star: StarSchema) -> DataFrame:
    """Return net revenue and total discounts per discount level."""
    return analysis.discount_impact(star).withColumnRenamed(
        "total_discount_given", "total_discounts"
    )


def order_details(star: StarSchema) -> DataFrame:
    """Join order lines to their current customer and product attributes, dropping unmatched lines."""
    lines = star.with_product(
        star.with_user(star.facts, "customer_name", "city"), "title", "category"
    )
    return lines.selectExpr(
        "order_line_id",
        "order_id",
        "order_date",
        "customer_name AS customer",
        "city",
        "title AS product",
        "category",
        "quantity",
        "unit_price",
        "discount_pct",
        "revenue",
    )


def recent_orders(star: StarSchema, limit: int = RECENT_LINES) -> DataFrame:
    """Return the latest `order_details` rows, null dates first. The limit counts lines and may split an order.

    To avoid joining the whole fact table for so few rows, this starts with a short lookback window
    whose date filter is pushed down to the scan, and widens it only if it returns too few rows.
    """
    max_order_date = star.facts.agg(F.max("order_date")).first()[0]
    for lookback_days in (3, 90) if max_order_date else ():
        recent_lines = newest_lines(
            star, limit, after=max_order_date - timedelta(lookback_days)
        )
        arrow_table = recent_lines.toArrow()
        if len(arrow_table) == limit:
            return recent_lines.sparkSession.createDataFrame(
                arrow_table, recent_lines.schema
            )
    return newest_lines(star, limit)


def newest_lines(star: StarSchema, limit: int, after: date | None = None) -> DataFrame:
    """Like `recent_orders`, but optionally limited to lines whose date is null or later than `after`."""
    lines = order_details(star)
    if after:
        lines = lines.filter(f"order_date IS NULL OR order_date > DATE'{after}'")
    sorted_lines = lines.orderBy(
        F.desc_nulls_first("order_date"),
        F.desc_nulls_first("order_id"),
        "order_line_id",
    )
    return sorted_lines.limit(limit).drop("order_line_id", "city")


def build_order_filter(
    category: str | None = NO_FILTER, customer: str | None = NO_FILTER
) -> Column:
    """Build an exact-match predicate for `recent_orders(star).where(...)`. 'All' or None disables a filter."""
    condition = F.lit(True)
    for name, value in {"category": category, "customer": customer}.items():
        if value not in (None, NO_FILTER):
            condition &= F.col(name) == value
    return condition


def filter_options(recent_lines: DataFrame) -> DataFrame:
    """Return the distinct categories and customers in recent orders, numbered per `field` in code point order."""
    values = (
        recent_lines.unpivot([], ["category", "customer"], "field", "value")
        .dropna()
        .distinct()
    )
    return values.withColumn(
        "place", F.row_number().over(Window.partitionBy("field").orderBy("value"))
    )


DATASETS = (
    store_kpis,
    revenue_trend,
    category_performance,
    product_ranking,
    customer_values,
    recent_orders,
    discount_analysis,
    rating_vs_revenue,
)
