from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb
from tillhouse.analytics import estimates, queries


def test_approx_customer_reach_is_close_to_exact_counts(spark, any_dir):
    exact = connect_duckdb(any_dir).sql("""
        SELECT category, period, count(*), count(DISTINCT user_key), count(DISTINCT order_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
              FROM fact_orders JOIN dim_product USING (product_key) WHERE order_date IS NOT NULL)
        GROUP BY ALL""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_customer_reach(spark, any_dir).collect()
    }
    assert estimated.keys() == expected.keys()
    for group, (line_count, *distinct_counts) in expected.items():
        assert estimated[group][0] == line_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_dir, like_a_cluster
):
    per_year = connect_duckdb(any_dir).sql("""
        SELECT year, list(value ORDER BY value)
        FROM (SELECT year(order_date) AS year, order_id, sum(revenue)::double AS value FROM fact_orders GROUP BY ALL)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY year""")
    values_by_year = dict(per_year.fetchall())
    rows = queries.approx_order_value_quantiles(spark, any_dir).collect()
    assert len(rows) == 5 * len(values_by_year)
    for year, percentile, order_count, value in rows:
        min_rank = bisect_left(values_by_year[year], value) + 1
        max_rank = bisect_right(values_by_year[year], value)
        tolerance = 0.001 * order_count + 1
        assert order_count == len(values_by_year[year])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("partitions", [1, 13])
def test_finds_best_sellers_when_products_exceed_sketch_capacity(spark, partitions):
    product_key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id < 2198 THEN -3 ELSE id END"
    facts = spark.range(200_000, numPartitions=partitions).selectExpr(
        f"{product_key_expr} AS product_key"
    )
    best_sellers = estimates.estimate_best_sellers(
        facts.union(spark.sql("SELECT NULL"))
    ).collect()
    assert {row.total_lines for row in best_sellers} == {200_000}
    assert {row[0]: row[1] for row in best_sellers} == pytest.approx(
        {-1: 1000, -2: 66_333}, abs=200
    )
