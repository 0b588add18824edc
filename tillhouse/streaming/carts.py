"""Streaming jobs that process carts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import (
    filter_accepted,
    reject,
    rejected,
    serialize_rejected_records,
)
from tillhouse.schemas import INPUT_SCHEMAS, QUARANTINE_SCHEMA
from tillhouse.scratch import cached
from tillhouse.sources.table import Table, WriteId, write_in_order
from tillhouse.star import StarSchema
from tillhouse.streaming.job import AggregatingJob, StreamJob
from tillhouse.transforms.orders import (
    CART_CONTENT_COLUMNS,
    explode_cart_items,
    look_up_products,
    look_up_users,
    price_lines,
    with_discounts,
)

SESSION_GAP_MINUTES = 30
LATE_AFTER_HOURS = 24


class CartFacts(StreamJob):
    """Appends a priced order line for each incoming cart item, and quarantines rejected carts and items.

    `open_star`, such as a warehouse's `star` method, is called for each batch to read the current dimensions.
    """

    _LINES = """
        pos bigint, item_index int, order_id bigint, user_key bigint, product_key bigint, order_date date,
        quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), discount_amt decimal(10,2),
        net_price decimal(10,2), revenue decimal(20,2)
    """

    def __init__(
        self, spark: SparkSession, folder: str, open_star: Callable[[], StarSchema]
    ):
        super().__init__(spark, folder)
        self.open_star = open_star
        self.lines = Table(spark, f"{folder}/lines", self._LINES)
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        with cached(
            self._screened_items(batch.withColumn("first_index", F.lit(0)))
        ) as validated:
            rejected_records = rejected(validated, "carts")
            lines = price_lines(filter_accepted(validated))
            write_in_order(
                [
                    (self.quarantine, rejected_records, "append"),
                    (self.lines, lines, "append"),
                ],
                write_id,
            )

    def retry_quarantine(self) -> DataFrame:
        """Reprocess quarantined records against the current dimensions and return the new lines.

        The stream must be stopped. Afterwards the quarantine holds only records that still fail, with their current
        reason. Lines are published first and never duplicated, so an interrupted retry is safe to rerun.
        """
        record_schema = f"{INPUT_SCHEMAS['raw_carts']}, first_index int"
        quarantined_carts = self.quarantine.read().select(
            F.inline(F.array(F.from_json("record", record_schema)))
        )
        with cached(self._screened_items(quarantined_carts)) as validated:
            lines = price_lines(filter_accepted(validated)).join(
                self.lines.read(), ["pos", "item_index"], "left_anti"
            )
            writes = [
                (self.lines, lines, "append"),
                (self.quarantine, rejected(validated, "carts"), "overwrite"),
            ]
            return write_in_order(writes)[0]

    def result(self) -> DataFrame:
        return self.lines.read()

    def _screened_items(self, carts: DataFrame) -> DataFrame:
        """Explode carts into items and validate them against the current dimensions.

        A rejected item is serialized as a single-item cart, with its original position in `first_index`.
        """
        star = self.open_star()
        header_cols = ", ".join(
            name for name in carts.columns if name not in ("products", "first_index")
        )
        orders = look_up_users(carts, star.users).selectExpr(
            "* EXCEPT (products)",
            "id AS order_id",
            "date(placed_at) AS order_date",
            "CASE WHEN id IS NULL THEN 'missing cart id' WHEN user_key IS NULL THEN 'unknown user' END AS reason",
            f"IF(reason IS NULL, NULL, to_json(struct({header_cols}, products, first_index))) AS cart",
            # Keep a rejected cart as a single row, so that one pass feeds both the lines and quarantine tables.
            "IF(reason IS NULL, products, array(NULL)) AS products",
        )
        items = look_up_products(
            explode_cart_items(with_discounts(orders)), star.products
        )
        items = items.withColumn("item_index", F.expr("first_index + item_index"))
        single_item_cart = f"struct({header_cols}, array(struct(product_id, quantity)) AS products, item_index AS first_index)"
        items = reject(
            items.selectExpr(
                "*",
                f"coalesce(cart, IF(unit_price IS NULL, to_json({single_item_cart}), NULL)) AS record",
            ),
            F.expr(
                "CASE WHEN product_key IS NULL THEN 'unknown product' WHEN unit_price IS NULL THEN 'no price' END"
            ),
        )
        return serialize_rejected_records(items).drop("cart")


class CartVersions(AggregatingJob):
    """Deduplicates carts, appending each version once no matter how often or how late it is redelivered."""

    _CARTS = """
        id bigint, user_id bigint, placed_at timestamp_ntz, products array<struct<product_id:bigint, quantity:int>>
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, Table(spark, f"{folder}/carts", self._CARTS), "append"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # A streaming `dropDuplicates` would send every duplicate of a cart to one task, while an aggregation
        # combines them before the shuffle. A version is new if it has appeared only in the current batch.
        return (
            stream.withColumn("batch_time", F.current_timestamp())
            .groupBy(*CART_CONTENT_COLUMNS)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "id AS cart_id",
            "user_id",
            "placed_at",
            "coalesce(array_size(products), 0) AS items",
            "coalesce(aggregate(products, 0L, (units, item) -> units + coalesce(item.quantity, 1)), 0) AS units",
        )


class CartSessions(AggregatingJob):
    """Groups each user's carts into sessions, which end after more than 30 minutes without a cart.

    The state is one row per user and 30-minute tumbling window, whose carts always belong to the same
    session. Unlike with `session_window`, a late cart updates a single row and the guest account is
    distributed across many tasks. Adjacent windows, at most 48 per user per day, are merged on read.
    """

    _SPELLS = """
        user_id bigint, slot timestamp_ntz, first_cart timestamp_ntz, last_cart timestamp_ntz,
        carts bigint, items bigint
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            Table(spark, f"{folder}/spells", self._SPELLS, keys=["user_id", "slot"]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("user_id IS NOT NULL AND placed_at IS NOT NULL")
            .withColumn(
                "slot", F.window("placed_at", f"{SESSION_GAP_MINUTES} minutes")["start"]
            )
            .groupBy("user_id", "slot")
            .agg(
                F.expr("min(placed_at) AS first_cart"),
                F.expr("max(placed_at) AS last_cart"),
                F.expr("count(*) AS carts"),
                F.expr("sum(coalesce(array_size(products), 0)) AS items"),
            )
        )

    def result(self) -> DataFrame:
        user_window = "OVER (PARTITION BY user_id ORDER BY slot)"
        gap = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
        return (
            self.table.read()
            .selectExpr(
                "*", f"first_cart > lag(last_cart) {user_window} + {gap} AS after_break"
            )
            .selectExpr("*", f"count_if(after_break) {user_window} AS session")
            .groupBy("user_id", "session")
            .agg(
                F.expr("min(first_cart) AS session_start"),
                F.expr("max(last_cart) AS session_end"),
                F.expr("sum(carts) AS carts"),
                F.expr("sum(items) AS items"),
            )
            .drop("session")
        )


class DailyCategorySales(StreamJob):
    """Maintains sales per day and category at list prices. A late cart updates the day on which it was placed.

    Each batch is pre-aggregated by product before the join, then added to the stored daily totals. A streaming
    aggregation would have to join every item, without adaptive query execution to handle skew from best sellers.
    """

    _KEYS = ("sale_date", "category")
    _MEASURES = ("lines", "units", "gross_amount", "late_lines")
    _SALES = """
        sale_date date, category string, lines bigint, units bigint, gross_amount decimal(38,2), late_lines bigint
    """

    def __init__(
        self, spark: SparkSession, folder: str, open_star: Callable[[], StarSchema]
    ):
        super().__init__(spark, folder)
        self.open_star = open_star
        self.sales = Table(spark, f"{folder}/sales", self._SALES, keys=self._KEYS)

    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        batch_sales = (
            explode_cart_items(batch.filter("placed_at IS NOT NULL"))
            .groupBy("product_id", F.expr("date(placed_at) AS sale_date"))
            .agg(
                F.expr("count(*) AS lines"),
                F.expr("sum(quantity) AS units"),
                F.expr(
                    f"count_if(fetched_at > placed_at + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_lines"
                ),
            )
            .join(self.open_star().products.filter("price IS NOT NULL"), "product_id")
            .selectExpr(
                *self._KEYS,
                "lines",
                "units",
                "price * units AS gross_amount",
                "late_lines",
                "true AS changed",
            )
        )
        totals = (
            batch_sales.unionByName(self.sales.read(), allowMissingColumns=True)
            .groupBy(*self._KEYS)
            .agg(
                *(F.sum(name).alias(name) for name in self._MEASURES),
                F.expr("any(changed) AS changed"),
            )
        )
        self.sales.write(totals.filter("changed"), "upsert", write_id)

    def result(self) -> DataFrame:
        return self.sales.read()
