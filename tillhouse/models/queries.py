"""Model queries over the warehouse in a data folder. Forward-looking models hold out the last days for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import filter_customer_lines
from tillhouse.models import (
    categories,
    demand,
    recommendations,
    regions,
    repeat_purchase,
)
from tillhouse.sources.folder import read_star, read_table

_HOLDOUT_DAYS = 180


def customer_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated customer to the nearest of eight fitted service regions."""
    customers = regions.get_geolocated_customers(
        read_table(spark, data_dir, "dim_user")
    )
    return regions.assign_regions(customers, regions.fit_region_centroids(customers))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, training on all but the last 180 days."""
    lines = filter_customer_lines(read_table(spark, data_dir, "fact_orders")).filter(
        "product_key IS NOT NULL"
    )
    cutoff = _get_training_cutoff(lines, "order_date", _HOLDOUT_DAYS)
    return recommendations.recommend(lines.filter(f"order_date <= DATE'{cutoff}'"))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for the 180-day holdout period."""
    lines = filter_customer_lines(read_table(spark, data_dir, "fact_orders"))
    return repeat_purchase.score_repeat_purchases(
        lines, _get_training_cutoff(lines, "order_date", repeat_purchase.HORIZON_DAYS)
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the four-week holdout period."""
    daily_orders = demand.count_daily_category_orders(read_star(spark, data_dir))
    return demand.forecast(
        daily_orders, _get_training_cutoff(daily_orders, "day", demand.HORIZON_DAYS)
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new product in the feed, return its listed category and the one predicted from its text."""
    catalogue = read_table(spark, data_dir, "dim_product")
    products = categories.get_new_products(
        read_table(spark, data_dir, "raw_products"), catalogue
    )
    suggestions = categories.suggest_categories(products, catalogue)
    return suggestions.selectExpr(
        "product_id", "category AS listed_category", "suggested_category"
    )


def _get_training_cutoff(df: DataFrame, date_column: str, holdout_days: int) -> date:
    """Return the last date of the training period. For empty input, the date is arbitrary."""
    return df.selectExpr(
        f"coalesce(max({date_column}), current_date()) - {holdout_days}"
    ).first()[0]
