"""Reconstruct the price history that the product upsert overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import round_cents
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.ordering import with_running_values
from tillhouse.transforms.orders import explode_cart_items


def get_price_snapshots(raw_products: DataFrame) -> DataFrame:
    """Return each product's unrounded `price` at each `listed_at`, using the last record within an extract."""
    return (
        raw_products.filter("id IS NOT NULL AND price IS NOT NULL")
        .groupBy(F.expr("id AS product_id"), F.expr("fetched_at AS listed_at"))
        .agg(F.expr("max_by(price, pos) AS price"))
    )


def build_price_history(raw_products: DataFrame) -> DataFrame:
    """Return one row per product and price validity period (SCD Type 2), based on extract time, not arrival order."""
    snapshots = get_price_snapshots(raw_products).withColumn(
        "price", round_cents(F.col("price"))
    )
    changes = with_running_values(
        snapshots, ["product_id"], ["listed_at"], previous={"old_price": "price"}
    ).filter("price IS DISTINCT FROM old_price")
    versions = with_running_values(
        changes,
        ["product_id"],
        ["listed_at"],
        totals={"version": "1"},
        previous={"old_since": "listed_at"},
    )
    # Each price change closes the previous version, leaving each product's latest version open.
    closed_versions = versions.filter("version > 1").selectExpr(
        "product_id",
        "version - 1 AS version",
        "old_price AS price",
        "old_since AS valid_from",
        "listed_at AS valid_to",
    )
    current_versions = versions.groupBy("product_id").agg(
        F.expr("max(version) AS version"),
        F.expr("max_by(price, version) AS price"),
        F.expr("max(listed_at) AS valid_from"),
    )
    return closed_versions.unionByName(
        current_versions, allowMissingColumns=True
    ).selectExpr(
        "product_id",
        "int(version) AS version",
        "price",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def get_item_prices_as_of(raw_carts: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return each cart item whose product has a price, with its price as of `placed_at` and its latest price."""
    snapshots = get_price_snapshots(raw_products)
    latest_prices = snapshots.groupBy("product_id").agg(
        F.expr("max_by(price, listed_at) AS price_now")
    )
    # Add the latest price to every version, and to a default version, to avoid a second join on the items.
    versions = join_group_summary(snapshots, latest_prices, ["product_id"]).unionByName(
        latest_prices, allowMissingColumns=True
    )
    items = explode_cart_items(raw_carts.select("pos", "placed_at", "products"))
    return (
        as_of_join(
            items,
            versions,
            "product_id",
            event_time="placed_at",
            version_time="listed_at",
        )
        .filter("price_now IS NOT NULL")
        .selectExpr(
            "pos",
            "item_index",
            "product_id",
            "quantity",
            "listed_at",
            "price AS price_then",
            "price_now",
        )
    )
