"""Test that micro-batch lookups return the current row for each key, at a cost independent of table size."""

import pytest

from tests.support import assert_same_rows, get_final_plan, create_df
from tillhouse.sources.table import Table
from tillhouse.streaming.lookups import look_up_current_rows

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, keys=["id"])


def lookup_current_rows(spark, table, *ids):
    return look_up_current_rows(
        table, SCHEMA, create_df(spark, "id bigint", [(key,) for key in ids]), "id"
    )


def test_lookup_returns_latest_row_per_distinct_key(spark, table):
    table.write(
        create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]),
        "overwrite",
    )
    table.write(create_df(spark, SCHEMA, [(2, "B"), (3, "C"), (5, "new")]), "upsert")
    table.write(create_df(spark, SCHEMA, [(3, None), (4, "D")]), "upsert")
    assert_same_rows(
        lookup_current_rows(spark, table, 1, 2, 2, 3, 5, 6, None),
        [(1, "a"), (2, "B"), (3, None), (5, "new")],
    )
    assert lookup_current_rows(spark, table).collect() == []


def test_lookup_on_unwritten_table_returns_no_rows(spark, table):
    result_df = lookup_current_rows(spark, table, 1)
    assert result_df.columns == ["id", "name"] and result_df.collect() == []


def test_lookup_filters_to_batch_keys_before_single_shuffle(
    spark, table, like_a_cluster
):
    for mode in ("overwrite", "upsert", "upsert"):
        table.write(spark.range(1000).selectExpr("id", f"'{mode}' AS name"), mode)
    plan = get_final_plan(lookup_current_rows(spark, table, 7)).split(
        "== Initial Plan =="
    )[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
