"""Analytics queries that read the warehouse from a data directory and return amounts as doubles."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    bundles,
    copurchase,
    customers,
    estimates,
    products,
    trends,
)
from tillhouse.analytics.baskets import Baskets
from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.scratch import scratch_path
from tillhouse.sources.folder import read_star
from tillhouse.sources.table import Table


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the prior year, and include a year-to-date total."""
    return cast_decimals_to_doubles(
        trends.compute_year_over_year(read_star(spark, data_dir))
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every calendar day, with moving averages and a running total."""
    return cast_decimals_to_doubles(
        trends.compute_daily_trend(read_star(spark, data_dir))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with subtotals by year, quarter and category."""
    return cast_decimals_to_doubles(trends.rollup(read_star(spark, data_dir)))


def true_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount cost weighted by quantity, which the standard reports do not account for."""
    return cast_decimals_to_doubles(products.discount_cost(read_star(spark, data_dir)))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and year."""
    return cast_decimals_to_doubles(
        products.rank_products_by_category(read_star(spark, data_dir))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product an ABC class based on its contribution to revenue."""
    return cast_decimals_to_doubles(
        products.assign_abc_classes(read_star(spark, data_dir))
    )


def rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between product rating and sales per category."""
    return products.compute_rating_correlation(read_star(spark, data_dir))


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category."""
    return products.compute_price_elasticity(read_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return cast_decimals_to_doubles(
        customers.compute_cohort_retention(read_star(spark, data_dir).facts)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return cast_decimals_to_doubles(
        customers.compute_rfm_scores(read_star(spark, data_dir).facts)
    )


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days between each customer's purchases."""
    return customers.compute_order_gaps(read_star(spark, data_dir).facts)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone, and compute each group's total revenue."""
    return cast_decimals_to_doubles(
        customers.resolve_identities(read_star(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return copurchase.find_top_copurchases(Baskets(read_star(spark, data_dir).facts))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return copurchase.compute_copurchase_pagerank(
        Baskets(read_star(spark, data_dir).facts)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products."""
    return bundles.find_frequent_itemsets(read_star(spark, data_dir).facts)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per category and month, then merge them to estimate distinct customers and orders per period."""
    summaries = Table(spark, scratch_path(spark, "reach_summaries"))
    summaries.write(estimates.reach_summaries(read_star(spark, data_dir)), "overwrite")
    return estimates.reach(summaries.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per year."""
    return estimates.estimate_order_value_quantiles(read_star(spark, data_dir).facts)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products on at least 0.5% of order lines, with estimated counts."""
    return estimates.estimate_best_sellers(read_star(spark, data_dir).facts)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's return rate with that of its category."""
    return products.compute_return_rates(read_star(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and product range effects."""
    return cast_decimals_to_doubles(
        trends.compute_revenue_bridge(read_star(spark, data_dir))
    )
