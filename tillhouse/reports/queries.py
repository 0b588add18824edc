"""The standard reports over the warehouse in a data folder, with amounts cast to doubles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.reports import analysis, dashboard
from tillhouse.sources.folder import read_star

# The shuffle hash join hashes each dim_user partition and streams the fact rows. A sort-merge join would buffer and
# sort them all in the same task that holds the distinct aggregation state.
QUARTERLY_CITY_SALES = """
    SELECT /*+ SHUFFLE_HASH(dim_user) */
           year, quarter, city,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT user_key) AS customers,
           count(DISTINCT category) AS categories,
           sum(revenue) AS revenue,
           sum(IF(is_weekend, revenue, NULL)) AS weekend_revenue
    FROM fact_orders
    JOIN dim_date USING (date_key)
    JOIN dim_product USING (product_key)
    JOIN dim_user USING (user_key)
    GROUP BY year, quarter, city
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units and revenue per calendar month."""
    return cast_decimals_to_doubles(
        analysis.monthly_revenue(read_star(spark, data_dir))
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue, average selling price and average rating per category."""
    return cast_decimals_to_doubles(
        analysis.category_revenue(read_star(spark, data_dir))
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and average discount per product, highest revenue first."""
    return cast_decimals_to_doubles(
        analysis.product_revenue(read_star(spark, data_dir))
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, lifetime value and first and last order dates per customer."""
    return cast_decimals_to_doubles(
        analysis.customer_summary(read_star(spark, data_dir))
    )


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, discounts and net revenue per discount level."""
    return cast_decimals_to_doubles(
        analysis.discount_impact(read_star(spark, data_dir))
    )


def best_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales, sorted by rating."""
    return cast_decimals_to_doubles(
        analysis.best_rated_products(read_star(spark, data_dir))
    )


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders per calendar year."""
    return cast_decimals_to_doubles(analysis.yearly_revenue(read_star(spark, data_dir)))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each warehouse table, as a sanity check after a load."""
    return analysis.warehouse_row_counts(read_star(spark, data_dir))


def adhoc_star_sql(
    spark: SparkSession, data_dir: str, statement: str = QUARTERLY_CITY_SALES
) -> DataFrame:
    """Run ad hoc SQL against the four warehouse tables. Defaults to quarterly sales per city."""
    return cast_decimals_to_doubles(read_star(spark, data_dir).sql(statement))


def store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's KPIs."""
    return cast_decimals_to_doubles(dashboard.store_kpis(read_star(spark, data_dir)))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's monthly revenue series."""
    return cast_decimals_to_doubles(dashboard.revenue_trend(read_star(spark, data_dir)))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's category table."""
    return cast_decimals_to_doubles(
        dashboard.category_performance(read_star(spark, data_dir))
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue share for the overview page's pie chart."""
    return cast_decimals_to_doubles(
        dashboard.category_share(read_star(spark, data_dir))
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product page's full table, combining products with equal attributes."""
    return cast_decimals_to_doubles(
        dashboard.product_ranking(read_star(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for the product page's bar chart."""
    return cast_decimals_to_doubles(dashboard.top_products(read_star(spark, data_dir)))


def rating_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the product page's scatter chart."""
    return cast_decimals_to_doubles(
        dashboard.rating_vs_revenue(read_star(spark, data_dir))
    )


def customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer page's full table."""
    return cast_decimals_to_doubles(
        dashboard.customer_values(read_star(spark, data_dir))
    )


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer page's KPIs."""
    return cast_decimals_to_doubles(
        dashboard.customer_kpis(dashboard.customer_values(read_star(spark, data_dir)))
    )


def customer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the customer page's map."""
    return cast_decimals_to_doubles(
        dashboard.customer_locations(read_star(spark, data_dir))
    )


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the order page's two discount charts."""
    return cast_decimals_to_doubles(
        dashboard.discount_analysis(read_star(spark, data_dir))
    )


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 order lines, with customer and product names."""
    return cast_decimals_to_doubles(dashboard.recent_orders(read_star(spark, data_dir)))


def recent_orders_filtered(
    spark: SparkSession,
    data_dir: str,
    category: str = "Chef'S Tools",
    customer: str = "guest checkout",
) -> DataFrame:
    """Return the recent order lines matching each filter `selection`: all, category, customer and both."""
    filters = {
        "all": dashboard.build_order_filter(),
        "category": dashboard.build_order_filter(category=category),
        "customer": dashboard.build_order_filter(customer=customer),
        "both": dashboard.build_order_filter(category, customer),
    }
    matched_filters = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in filters.items()))
    )
    return recent_orders(spark, data_dir).select(
        F.explode(matched_filters).alias("selection"), "*"
    )


def recent_order_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the two drop-down filters on recent orders."""
    return dashboard.filter_options(recent_orders(spark, data_dir))
