"""Queries that run the transforms on the feeds and responses in a data folder, returning amounts as doubles.

Rejected records are written to the `quarantine` table if one is provided, or to scratch space otherwise.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.operators.constraints import (
    filter_accepted,
    rejected,
    serialize_rejected_records,
)
from tillhouse.schemas import DIM_PRODUCT, DIM_USER, TableSpec
from tillhouse.scratch import materialize, scratch_path
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import deduplicate_responses, explode_responses
from tillhouse.sources.folder import read_star, read_table
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.transforms import dimensions, orders, payloads, prices


def build_user_dimension(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Build the customer dimension from the user feed only, assigning surrogate keys in arrival order."""
    return _build_dimension(
        dimensions.screen_users(read_table(spark, data_dir, "raw_users")),
        DIM_USER,
        quarantine,
    )


def build_product_dimension(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Build the product dimension from the product feed only, assigning surrogate keys in arrival order."""
    return _build_dimension(
        dimensions.screen_products(read_table(spark, data_dir, "raw_products")),
        DIM_PRODUCT,
        quarantine,
    )


def parse_user_json(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Parse the /users responses and return the valid users as flattened rows."""
    return _quarantine_and_get_accepted(
        payloads.parse_users(_read_response_elements(spark, data_dir, "/users")),
        DIM_USER,
        quarantine,
    )


def parse_product_json(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Parse the /products responses and return the valid products as flattened rows."""
    return _quarantine_and_get_accepted(
        payloads.parse_products(_read_response_elements(spark, data_dir, "/products")),
        DIM_PRODUCT,
        quarantine,
    )


def parse_cart_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the /carts responses into one row per cart item, with its cart index and item index."""
    carts = payloads.parse_carts(
        _read_response_elements(spark, data_dir, "/carts")
    ).withColumnRenamed("item_index", "cart_index")
    return orders.explode_cart_items(carts).selectExpr(
        "response_id",
        "cart_index",
        "item_index",
        "id AS cart_id",
        "user_id",
        "placed_at",
        "product_id",
        "quantity",
    )


def resolve_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart item with its surrogate keys and price, or the reason a load would drop it."""
    star = read_star(spark, data_dir)
    items = orders.resolve_items(
        read_table(spark, data_dir, "raw_carts"), star.users, star.products
    )
    return cast_decimals_to_doubles(
        items.select(
            "pos",
            "item_index",
            "user_key",
            "product_key",
            "quantity",
            "unit_price",
            "outcome",
        )
    )


def number_cart_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an order ID, date and discount to each cart of a known user, for a single cycle."""
    carts = orders.number_carts(
        read_table(spark, data_dir, "raw_carts"),
        read_table(spark, data_dir, "dim_user"),
    )
    return orders.build_order_headers(carts, orders.OrderHistory(cycles=1))


def replay_cart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for the order history generated by replicating the carts over 100 cycles."""
    star = read_star(spark, data_dir)
    carts = orders.number_carts(read_table(spark, data_dir, "raw_carts"), star.users)
    return cast_decimals_to_doubles(
        orders.compute_daily_order_totals(carts, star.products, orders.OrderHistory())
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's price history as validity periods and read it back."""
    versions = prices.build_price_history(read_table(spark, data_dir, "raw_products"))
    return (
        Table(spark, scratch_path(spark, "price_history"))
        .write(versions, "overwrite")
        .read()
    )


def cart_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart item's price at the time the cart was placed, along with its latest price."""
    return prices.get_item_prices_as_of(
        read_table(spark, data_dir, "raw_carts"),
        read_table(spark, data_dir, "raw_products"),
    )


def _read_response_elements(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return explode_responses(
        deduplicate_responses(read_table(spark, data_dir, "api_responses"), endpoint)
    )


def _quarantine_rejected(
    records: DataFrame, spec: TableSpec, quarantine: Table | None
) -> None:
    (quarantine or Warehouse.scratch(records.sparkSession).quarantine).write(
        rejected(records, spec.name), "append"
    )


def _build_dimension(
    records: DataFrame, spec: TableSpec, quarantine: Table | None
) -> DataFrame:
    jobs = {
        "rows": partial(dimensions.new_dimension, records, spec),
        "rest": partial(_quarantine_rejected, records, spec, quarantine),
    }
    return cast_decimals_to_doubles(
        run_concurrently(records.sparkSession, jobs)["rows"]
    )


def _quarantine_and_get_accepted(
    records: DataFrame, spec: TableSpec, quarantine: Table | None
) -> DataFrame:
    columns = [
        "response_id",
        "item_index",
        *(name for name in spec.columns if name != spec.key),
    ]
    parsed = materialize(
        serialize_rejected_records(records.select(*columns, "reason", "record")),
        "parsed",
    )
    _quarantine_rejected(parsed, spec, quarantine)
    return filter_accepted(parsed)
