"""Data quality checks and audits over the tables in a data folder, with amounts cast to doubles."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.quality import audits, drift
from tillhouse.schemas import DIM_PRODUCT, DIM_USER, FACT_ORDERS
from tillhouse.sources.folder import read_star, read_table
from tillhouse.transforms import dimensions


def fact_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored discounts, net prices and revenues that violate the pricing rule."""
    return cast_decimals_to_doubles(
        audits.find_mispriced_amounts(read_table(spark, data_dir, "fact_orders"))
    )


def repeated_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order lines that a rerun may have appended."""
    return cast_decimals_to_doubles(
        audits.repeated_lines(read_table(spark, data_dir, "fact_orders"))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON path and type in the recorded API responses."""
    return drift.profile_fields(read_table(spark, data_dir, "api_responses"))


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored order ids used for more than one customer or date."""
    return cast_decimals_to_doubles(
        audits.find_conflicting_orders(read_table(spark, data_dir, "fact_orders"))
    )
