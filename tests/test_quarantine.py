"""Test that each job writes exactly its rejected rows to a quarantine table the caller can read."""

import pytest

from tests.support import assert_same_rows, get_final_plan, create_df, run_reference_sql
from tillhouse.functions.amounts import cast_decimals_to_doubles
from tillhouse.operators.merge import find_matching_rows
from tillhouse.schemas import DIM_PRODUCT, DIM_USER
from tillhouse.sources.extract import deduplicate_responses, explode_responses
from tillhouse.sources.folder import read_table
from tillhouse.sources.table import WriteId
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.carts import CartFacts
from tillhouse.streaming.customers import UserUpserts
from tillhouse.transforms import queries
from tillhouse.transforms.dimensions import screen_products, screen_users

FEEDS = {
    "users": (
        DIM_USER,
        screen_users,
        queries.build_user_dimension,
        queries.parse_user_json,
    ),
    "products": (
        DIM_PRODUCT,
        screen_products,
        queries.build_product_dimension,
        queries.parse_product_json,
    ),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse").create()


def get_invalid_positions(spark, data_dir, feed):
    valid_positions = {
        row[0] for row in run_reference_sql(f"fitting_{feed}", data_dir)[1]
    }
    return [
        (row.pos,)
        for row in read_table(spark, data_dir, f"raw_{feed}").collect()
        if row.pos not in valid_positions
    ]


def get_quarantined_positions(warehouse):
    rejected_df = warehouse.quarantine.read().filter("reason IS NOT NULL")
    return rejected_df.selectExpr("bigint(get_json_object(record, '$.pos'))")


@pytest.mark.parametrize("feed", FEEDS)
def test_parsed_and_quarantined_counts_sum_to_input_count(
    spark, odd_dir, warehouse, feed
):
    parsed_count = FEEDS[feed][3](spark, odd_dir, warehouse.quarantine).count()
    input_count = explode_responses(
        deduplicate_responses(read_table(spark, odd_dir, "api_responses"), f"/{feed}")
    ).count()
    assert 0 < warehouse.quarantine.read().count() == input_count - parsed_count


def test_replayed_batch_quarantines_invalid_users_once(
    spark, odd_dir, warehouse, tmp_path
):
    job = UserUpserts(warehouse, f"{tmp_path}/job")
    for _ in range(2):
        job.store(
            job.transform(read_table(spark, odd_dir, "raw_users")), WriteId("stream")
        )
    assert_same_rows(
        get_quarantined_positions(warehouse),
        get_invalid_positions(spark, odd_dir, "users"),
    )


def test_matching_small_batch_does_not_shuffle_target_table(
    spark, odd_dir, like_a_cluster
):
    matched_df = find_matching_rows(
        read_table(spark, odd_dir, "dim_user"),
        create_df(spark, "user_id long", [(1,)]),
        "user_id",
    )
    assert "hashpartitioning" not in get_final_plan(matched_df)


def test_retry_quarantine_recovers_each_line_exactly_once(
    spark, odd_dir, warehouse, tmp_path
):
    job = CartFacts(spark, f"{tmp_path}/job", warehouse.star)
    job.store(read_table(spark, odd_dir, "raw_carts"), WriteId("feed"))
    for spec in (DIM_USER, DIM_PRODUCT):
        assert job.result().count() == 0
        warehouse.table(spec).write(read_table(spark, odd_dir, spec.name), "overwrite")
        job.retry_quarantine()
    assert job.retry_quarantine().count() == 0
    assert_same_rows(
        cast_decimals_to_doubles(job.result()),
        run_reference_sql("stream_cart_facts", odd_dir)[1],
    )

    baseline_job = CartFacts(spark, f"{tmp_path}/on-time", warehouse.star)
    baseline_job.store(read_table(spark, odd_dir, "raw_carts"), WriteId("feed"))
    assert_same_rows(job.quarantine.read(), baseline_job.quarantine.read())
