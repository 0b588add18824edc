"""Queries that replay a table from a data folder through a streaming job, restarting it between batches.

Each job writes to scratch space and returns its final result, with amounts as doubles.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.scratch import scratch_path
from tillhouse.sources.folder import read_star, read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.carts import (
    CartFacts,
    CartSessions,
    CartVersions,
    DailyCategorySales,
)
from tillhouse.streaming.customers import CustomerValues, UserUpserts
from tillhouse.streaming.prices import PriceChanges
from tillhouse.streaming.replay import replay
from tillhouse.streaming.responses import ResponseIngest


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses and return health metrics per endpoint and ten-minute window."""
    job = ResponseIngest(spark, scratch_path(spark, "response_ingest"))
    return replay(job, read_table(spark, data_dir, "api_responses"), "response_id")


def stream_cart_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build priced order lines from incoming carts using the stored dimensions."""
    job = CartFacts(
        spark, scratch_path(spark, "cart_facts"), partial(read_star, spark, data_dir)
    )
    return cast_decimals_to_doubles(
        replay(job, read_table(spark, data_dir, "raw_carts"), "pos")
    )


def stream_cart_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cart stream, emitting each cart version once."""
    job = CartVersions(spark, scratch_path(spark, "cart_versions"))
    return replay(job, read_table(spark, data_dir, "raw_carts"), "pos")


def stream_cart_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's carts into shopping sessions."""
    job = CartSessions(spark, scratch_path(spark, "cart_sessions"))
    return replay(job, read_table(spark, data_dir, "raw_carts"), "pos")


def stream_daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily sales per category as carts arrive."""
    job = DailyCategorySales(
        spark, scratch_path(spark, "daily_sales"), partial(read_star, spark, data_dir)
    )
    return cast_decimals_to_doubles(
        replay(job, read_table(spark, data_dir, "raw_carts"), "pos")
    )


def stream_user_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user feed into a copy of the customer dimension."""
    job = UserUpserts(
        Warehouse.scratch(spark).create(copy_of=data_dir),
        scratch_path(spark, "user_upserts"),
    )
    return cast_decimals_to_doubles(
        replay(job, read_table(spark, data_dir, "raw_users"), "pos")
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each price change in the product feed."""
    job = PriceChanges(
        spark,
        scratch_path(spark, "price_changes"),
        read_table(spark, data_dir, "dim_product"),
    )
    return replay(job, read_table(spark, data_dir, "raw_products"), "pos")


def stream_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's lifetime value as order lines are appended."""
    job = CustomerValues(spark, scratch_path(spark, "customer_values"))
    return cast_decimals_to_doubles(
        replay(job, read_table(spark, data_dir, "fact_orders"), "order_line_id")
    )
