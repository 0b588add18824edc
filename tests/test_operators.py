import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, create_df
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.constraints import (
    filter_accepted,
    conform,
    reject_orphans,
    rejected,
)
from tillhouse.operators.groups import join_group_summary, get_top_n_per_group
from tillhouse.operators.merge import upsert, with_actions
from tillhouse.operators.ordering import EVERY_ROW, number_rows, with_running_values
from tillhouse.operators.summary import summarize
from tillhouse.schemas import TableSpec
from tillhouse.session import session_settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")

THINGS_SPEC = TableSpec(
    "things",
    {"key": "bigint", "id": "bigint", "name": "varchar(3)", "price": "decimal(4,2)"},
    natural_key="id",
    required=("id",),
    updatable=("price",),
)


@pytest.fixture
def events(spark):
    """Return a skewed DataFrame with one hot key and long runs of null values."""
    rng = random.Random(0)
    keys = ["hot"] * 6 + ["a", "z", None]
    values = [
        None if 100 < step < 400 else rng.choice([None, 1, -7]) for step in range(600)
    ]
    rows = [(rng.choice(keys), step**5, value) for step, value in enumerate(values)]
    rng.shuffle(rows)
    return create_df(spark, "key string, at bigint, value int", rows)


@pytest.mark.parametrize("dense_up_to", [None, 599**5])
def test_sequences_are_gapless_and_ordered(events, dense_up_to):
    numbered = number_rows(
        events, ["at"], {"every": EVERY_ROW, "positive": "value > 0"}, dense_up_to
    )
    expected_df = events.selectExpr(
        "*",
        "row_number() OVER (ORDER BY at)",
        "IF(value > 0, count_if(value > 0) OVER (ORDER BY at), NULL)",
    )
    assert_same_rows(numbered.rows, expected_df)
    assert numbered.counts == {
        "every": 600,
        "positive": events.filter("value > 0").count(),
    }


def test_unnumbered_rows_are_written_last_in_each_file(spark):
    numbered_df = number_rows(
        spark.range(5000), ["id"], {"number": "id % 7 > 0"}, dense_up_to=5000
    ).rows
    positions_df = numbered_df.selectExpr(
        "number", "monotonically_increasing_id() AS at", "input_file_name() AS file"
    )
    nulls_last = F.expr(
        "max(IF(number IS NOT NULL, at, NULL)) < min(IF(number IS NULL, at, NULL)) AS apart"
    )
    assert {
        row.apart for row in positions_df.groupBy("file").agg(nulls_last).collect()
    } == {True}


def test_duplicate_rows_get_unique_numbers_without_sort_keys(spark):
    numbered = number_rows(
        spark.range(100, numPartitions=7).selectExpr("1 AS same"),
        [],
        {"number": EVERY_ROW},
    )
    assert sorted(row.number for row in numbered.rows.collect()) == list(range(1, 101))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_values_match_window_functions(events, keys):
    window = f"{'PARTITION BY key' if keys else ''} ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND"
    expected_df = events.selectExpr(
        "*",
        f"sum(value) OVER ({window} CURRENT ROW)",
        f"last(value, true) OVER ({window} 1 PRECEDING)",
    )
    running_df = with_running_values(
        events, keys, ["at"], totals={"total": "value"}, previous={"last": "value"}
    )
    assert_same_rows(running_df, expected_df)


def test_running_values_distribute_hot_key_across_tasks(events):
    running_df = with_running_values(events, ["key"], ["at"], totals={"place": "1"})
    hot_key_df = events.sparkSession.read.parquet(*running_df.inputFiles()).filter(
        "key = 'hot'"
    )
    assert hot_key_df.select(F.input_file_name()).distinct().count() > 2


def test_running_values_preserve_data_types(events):
    typed_df = events.selectExpr(
        "*", "TIMESTAMP_NTZ'2024-09-29 03:00:00' AS moment", "1.25 AS amount"
    )
    running_df = with_running_values(
        typed_df, [], ["at"], totals={"total": "amount"}, previous={"before": "moment"}
    )
    assert running_df.select("total", "before").dtypes == [
        ("total", "decimal(13,2)"),
        ("before", "timestamp_ntz"),
    ]
    assert running_df.filter("before = moment").count() == 599


def test_as_of_join_matches_latest_version_at_or_before_event_time(spark):
    prices = [(1, 10, 5), (1, 20, 6), (2, 0, 9), (2, None, 2), (None, 0, 1)]
    versions_df = create_df(spark, "key int, since int, price int", prices)
    times = [
        (1, 9),
        (1, 10),
        (1, 19),
        (1, None),
        (2, None),
        (2, -1),
        (2, 0),
        (3, 50),
        (None, 50),
        *[(1, 20)] * 200,
    ]
    events_df = create_df(
        spark,
        "id int, key int, at int",
        [(index, *event) for index, event in enumerate(times)],
    )
    joined_rows = (
        as_of_join(events_df, versions_df, "key", "at", "since").orderBy("id").collect()
    )
    assert [row.price for row in joined_rows] == [
        None,
        5,
        5,
        None,
        2,
        2,
        9,
        None,
        None,
        *[6] * 200,
    ]


def test_distinct_counts_are_exact_across_bigint_range(spark):
    rng = random.Random(0)
    ids = [None, -(2**63), 2**63 - 1, *range(-70, 130)]
    rows = [
        (rng.choice([1, None]), rng.choice("xy"), rng.choice(ids), rng.choice(ids[:9]))
        for _ in range(900)
    ]
    df = create_df(spark, "a int, b string, first bigint, second bigint", rows)
    summary_df = summarize(
        df,
        ["a", "b"],
        distinct={"firsts": "first", "seconds": "second"},
        totals={"size": F.count("*")},
        lowest={"low": "first"},
        highest={"high": "first"},
        subtotals=True,
    )
    agg_exprs = [
        "2 - grouping(a) - grouping(b)",
        "count(DISTINCT first)",
        "count(DISTINCT second)",
        "count(*)",
    ]
    expected_df = df.rollup("a", "b").agg(
        *map(F.expr, agg_exprs), F.min("first"), F.max("first")
    )
    assert_same_rows(
        summary_df.select(
            "a", "b", "level", "firsts", "seconds", "size", "low", "high"
        ),
        expected_df,
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(1, 400), 399)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (9000, 9000),
        (5, None),
    ]
    expected = [(node, 1) for node in range(2, 400)] + [
        (node, 1000) for node in [*range(1001, 1300), 1500]
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, "one bigint, other bigint", edges)),
        expected,
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(events):
    assert "row_number(), 2, Partial" in get_final_plan(
        get_top_n_per_group(events, ["key"], ["at"], 2)
    )


def test_join_group_summary_splits_skewed_partition(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id % 50, NULL) AS key", "uuid() AS payload"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_conf):
        joined_df = join_group_summary(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert joined_df.filter("key IS NULL AND count = 40000").count() == 40_000


def test_conform_rounds_before_checking_constraints(spark):
    cases = [
        (1, "🌿🌿🌿", 2.675),
        (2, "four", 1.0),
        (3, None, 99.995),
        (None, "", 1.0),
        (5, None, None),
    ]
    conformed_df = conform(
        create_df(spark, "id bigint, name string, price double", cases), THINGS_SPEC
    )
    assert_same_rows(
        filter_accepted(conformed_df), [(1, "🌿🌿🌿", Decimal("2.68")), (5, None, None)]
    )
    assert_same_rows(
        rejected(conformed_df, "things"),
        [
            ("things", "unfit name", '{"id":2,"name":"four","price":1.0}'),
            ("things", "unfit price", '{"id":3,"price":99.995}'),
            ("things", "missing id", '{"name":"","price":1.0}'),
        ],
    )


def test_reject_orphans_allows_null_foreign_keys(spark):
    df = create_df(spark, "key int", [(1,), (2,), (2,), (None,)])
    result_df = reject_orphans(df, {"key": create_df(spark, "key int", [(1,)])})
    assert_same_rows(
        result_df.select("key", "reason"),
        [(1, None), (2, "unknown key"), (2, "unknown key"), (None, None)],
    )


def test_upsert_preserves_surrogate_keys_and_updates_only_updatable_columns(spark):
    price = Decimal(1)
    target_df = create_df(
        spark,
        THINGS_SPEC.ddl,
        [(5, 70, "old", price), (9, 30, "old", price), (2, 10, "old", price)],
    )
    records = [
        (3, 70, "new", None),
        (2, 1, "new", price),
        (1, 99, "new", price),
        (0, 30, "new", price),
    ]
    source_df = create_df(
        spark, "pos bigint, id bigint, name string, price decimal(4,2)", records
    )
    merged_df = upsert(target_df, source_df, THINGS_SPEC)
    assert_same_rows(
        with_actions(target_df, merged_df, THINGS_SPEC),
        [
            (2, 10, "old", price, "unchanged"),
            (5, 70, "old", None, "updated"),
            (9, 30, "old", price, "unchanged"),
            (10, 99, "new", price, "inserted"),
            (11, 1, "new", price, "inserted"),
        ],
    )
    assert_same_rows(upsert(merged_df, source_df, THINGS_SPEC), merged_df)
