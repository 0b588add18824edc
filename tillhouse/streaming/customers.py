"""Streaming jobs that maintain customer tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import (
    filter_accepted,
    rejected,
    serialize_rejected_records,
)
from tillhouse.operators.merge import compute_upsert_changes
from tillhouse.schemas import DIM_USER
from tillhouse.scratch import cached
from tillhouse.session import run_concurrently
from tillhouse.sources.table import Table, WriteId
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import AggregatingJob, StreamJob
from tillhouse.streaming.lookups import look_up_current_rows
from tillhouse.transforms.dimensions import screen_users


class UserUpserts(StreamJob):
    """Upserts user records, which arrive in `pos` order, into a warehouse's dim_user, writing only changed rows.

    Each record behaves like a separate load: the first record for an ID inserts the row, and later ones
    update only the contact columns.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        self.users = warehouse.table(DIM_USER)
        self.quarantine = warehouse.quarantine

    def transform(self, stream: DataFrame) -> DataFrame:
        return serialize_rejected_records(screen_users(stream))

    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        first_and_last = (
            filter_accepted(batch)
            .groupBy("user_id")
            .agg(
                F.min_by(F.struct("*"), "pos").alias("first"),
                F.max_by(F.struct(*DIM_USER.updatable), "pos").alias("last"),
            )
        )
        incoming = (
            first_and_last.select("first.*", "last")
            .drop(*DIM_USER.updatable)
            .select("*", "last.*")
            .drop("last")
        )

        def upsert_users() -> None:
            existing = look_up_current_rows(
                self.users, DIM_USER.ddl, filter_accepted(batch), "user_id"
            )
            changes = compute_upsert_changes(
                existing, incoming, DIM_USER, self.users.highest(DIM_USER.key)
            )
            self.users.write(changes.rows(), "upsert", write_id)

        def quarantine_rejected() -> None:
            self.quarantine.write(rejected(batch, DIM_USER.name), "append", write_id)

        with cached(batch):
            run_concurrently(
                self.spark, {"merge": upsert_users, "set_aside": quarantine_rejected}
            )

    def result(self) -> DataFrame:
        return self.users.read()


class CustomerValues(AggregatingJob):
    """Maintains each customer's order count, units and lifetime value from a stream of order lines."""

    _TOTALS = """
        user_key bigint, total_orders bigint, units_bought bigint, lifetime_value decimal(22,2),
        first_order date, last_order date
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            Table(spark, f"{folder}/totals", self._TOTALS, keys=["user_key"]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Streaming doesn't support distinct counts, so union the lines with one marker row per new order.
        lines = stream.filter("user_key IS NOT NULL")
        new_orders = _deduplicate_stream(
            lines.filter("order_id IS NOT NULL").select("user_key", "order_id")
        )
        return (
            lines.drop("order_id")
            .unionByName(new_orders, allowMissingColumns=True)
            .groupBy("user_key")
            .agg(
                F.expr("count(order_id) AS total_orders"),
                F.expr("sum(quantity) AS units_bought"),
                F.expr("sum(revenue) AS lifetime_value"),
                F.expr("min(order_date) AS first_order"),
                F.expr("max(order_date) AS last_order"),
            )
        )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows. A streaming `dropDuplicates` shuffles every row, so deduplicate map-side first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
