"""Streaming results must not depend on batch boundaries or on a batch being retried after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, run_reference_sql
from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.sources.folder import read_star, read_table
from tillhouse.sources.table import PendingWrite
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

# Each job's source table and the filter for the first of two batches. Order-independent jobs get out-of-order input.
INPUTS = {
    "stream_cart_facts": ("raw_carts", "pos % 2 = 0"),
    "stream_cart_dedup": ("raw_carts", "pos % 2 = 0"),
    "stream_cart_sessions": ("raw_carts", "pos % 2 = 0"),
    "stream_daily_category_sales": ("raw_carts", "pos % 2 = 0"),
    "stream_customer_values": ("fact_orders", "order_line_id % 2 = 0"),
    "stream_response_ingest": ("api_responses", "rand(1) < 0.5"),
    "stream_user_upserts": ("raw_users", "pos < 90"),
    "stream_price_changes": ("raw_products", "pos < 90"),
}


@pytest.fixture
def new_job(spark, odd_dir, tmp_path):
    star = read_star(spark, odd_dir)
    job_dir = str(tmp_path / "job")
    job_factories = {
        "stream_cart_facts": lambda: CartFacts(spark, job_dir, lambda: star),
        "stream_cart_dedup": lambda: CartVersions(spark, job_dir),
        "stream_cart_sessions": lambda: CartSessions(spark, job_dir),
        "stream_daily_category_sales": lambda: DailyCategorySales(
            spark, job_dir, lambda: star
        ),
        "stream_customer_values": lambda: CustomerValues(spark, job_dir),
        "stream_response_ingest": lambda: ResponseIngest(spark, job_dir),
        "stream_user_upserts": lambda: UserUpserts(
            Warehouse(spark, job_dir).create(copy_of=odd_dir), job_dir
        ),
        "stream_price_changes": lambda: PriceChanges(spark, job_dir, star.products),
    }
    return lambda name: job_factories[name]()


@pytest.mark.parametrize("name", INPUTS)
def test_output_is_exactly_once_after_post_commit_crash(
    spark, odd_dir, tmp_path, monkeypatch, new_job, name
):
    table_name, first_batch_filter = INPUTS[name]
    source_df = read_table(spark, odd_dir, table_name)
    input_dir = str(tmp_path / "inbox")
    original_publish = PendingWrite.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise RuntimeError("power cut")

    def run_job():
        new_job(name).start(
            spark.readStream.schema(source_df.schema).parquet(input_dir)
        ).awaitTermination()

    source_df.filter(first_batch_filter).write.parquet(input_dir)
    run_job()
    assert new_job(name).result().count() > 0
    source_df.filter(f"NOT ({first_batch_filter})").write.parquet(input_dir, "append")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PendingWrite, "publish", publish_and_crash)
        run_job()
    run_job()
    assert_same_rows(
        cast_decimals_to_doubles(new_job(name).result()),
        run_reference_sql(name, odd_dir)[1],
    )


def test_every_response_is_stored_or_quarantined_once(spark, odd_dir, new_job):
    job = new_job("stream_response_ingest")
    endpoint_stats = replay(
        job, read_table(spark, odd_dir, "api_responses"), "page_no", batches=2
    ).groupBy("endpoint")
    assert_same_rows(
        job.records.read().groupBy("endpoint").count(), endpoint_stats.sum("records")
    )
    assert_same_rows(
        job.quarantine.read().groupBy("source").count(), endpoint_stats.sum("failures")
    )


def test_dropped_carts_and_items_are_quarantined(spark, odd_dir, new_job):
    job = new_job("stream_cart_facts")
    carts = read_table(spark, odd_dir, "raw_carts")
    line_count = replay(job, carts, "pos", batches=1).count()
    valid_carts = carts.filter("id IS NOT NULL").join(
        read_table(spark, odd_dir, "dim_user"), "user_id"
    )
    dropped = dict(job.quarantine.read().groupBy("reason").count().collect())
    assert (
        dropped["missing cart id"] + dropped["unknown user"]
        == carts.count() - valid_carts.count()
    )
    assert (
        dropped["unknown product"] + dropped["no price"]
        == valid_carts.selectExpr("explode(products)").count() - line_count
    )


def test_cluster_uses_rocksdb_state_store_and_preserves_session_config(
    spark, odd_dir, tmp_path, monkeypatch, new_job
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    carts = read_table(spark, odd_dir, "raw_carts")
    original_conf = spark.conf.getAll
    carts.write.parquet(f"{tmp_path}/inbox")
    job = new_job("stream_cart_dedup")
    query = job.start(
        spark.readStream.schema(carts.schema).parquet(f"{tmp_path}/inbox"),
        "1 second",
        partitions=2,
    )
    query.processAllAvailable()
    query.stop()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf
    assert_same_rows(job.result(), run_reference_sql("stream_cart_dedup", odd_dir)[1])
