"""Price change events from the stream of product records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import round_cents
from tillhouse.operators.merge import find_matching_rows
from tillhouse.operators.ordering import with_running_values
from tillhouse.sources.table import Table, WriteId, write_in_order
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.lookups import look_up_current_rows


class PriceChanges(StreamJob):
    """Appends an event whenever a product's price differs from its previous one. Expects records in `pos` order.

    A product's first record is compared with its price in `dim_product`. The latest prices are stored in a
    table because per-key state would send all records for a hot key to a single task for sorting.
    """

    _EVENTS = "pos bigint, product_id bigint, fetched_at timestamp_ntz, old_price double, new_price double"
    _LAST_PRICES = "product_id bigint, last_price double"

    def __init__(self, spark: SparkSession, folder: str, dim_product: DataFrame):
        super().__init__(spark, folder)
        self.stored_prices = dim_product.selectExpr(
            "product_id", "double(price) AS stored_price"
        )
        self.events = Table(spark, f"{folder}/events", self._EVENTS)
        self.last_prices = Table(
            spark, f"{folder}/last_prices", self._LAST_PRICES, ["product_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_records = stream.filter("id IS NOT NULL AND price IS NOT NULL")
        new_price = round_cents(F.col("price")).alias("new_price")
        return valid_records.select(
            "pos", F.expr("id AS product_id"), "fetched_at", new_price
        )

    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        key = "product_id"
        records = with_running_values(
            batch, [key], ["pos"], previous={"old_price": "new_price"}
        )
        first_records = records.filter("old_price IS NULL")
        first_with_old_price = (
            first_records.join(
                look_up_current_rows(
                    self.last_prices, self._LAST_PRICES, first_records, key
                ),
                key,
                "left",
            )
            .join(
                find_matching_rows(self.stored_prices, first_records, key), key, "left"
            )
            .withColumn("old_price", F.expr("coalesce(last_price, stored_price)"))
        )
        events = records.union(first_with_old_price.select(records.columns)).filter(
            "old_price != new_price"
        )
        latest_prices = records.groupBy(key).agg(
            F.expr("max_by(new_price, pos) AS last_price")
        )
        # Write events first: if that write is retried, it must still see the prices from before this batch.
        write_in_order(
            [
                (self.events, events, "append"),
                (self.last_prices, latest_prices, "upsert"),
            ],
            write_id,
        )

    def result(self) -> DataFrame:
        return self.events.read()
