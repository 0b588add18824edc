"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.star import StarSchema

# 2^14 HyperLogLog registers: at most 16 kB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14


def reach_summaries(star: StarSchema) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of distinct customers and orders per category and month."""
    return (
        star.with_product(star.facts.filter("order_date IS NOT NULL"), "category")
        .groupBy("category", F.expr("trunc(order_date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS lines"),
            F.hll_sketch_agg("user_key", _REGISTER_BITS).alias("customers"),
            F.hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
        )
    )


def reach(summaries: DataFrame) -> DataFrame:
    """Merge `reach_summaries` sketches to estimate customers and orders per category by month, year and 'all' time."""
    period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        summaries.selectExpr("*", period_expr)
        .groupBy("category", "period")
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
            F.expr("hll_sketch_estimate(hll_union_agg(orders)) AS orders"),
        )
    )


def estimate_order_value_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate yearly order value percentiles. Each is an actual order value, with rank error up to about 1/10,000."""
    orders = (
        facts.filter(
            "order_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL"
        )
        .groupBy(F.expr("year(order_date) AS year"), "order_id")
        .agg(F.expr("double(sum(revenue)) AS value"))
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        orders.groupBy("year")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.expr("count(*) AS orders"),
            quantiles.alias("order_value"),
        )
        .selectExpr("year", "orders", "inline(arrays_zip(percentile, order_value))")
        .select("year", "percentile", "orders", "order_value")
    )


def estimate_best_sellers(
    facts: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find, in one pass, every product on at least `min_share` of order lines and none below `min_share - tolerance`.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count, regardless of row
    order. The sketch is sized for half the tolerance, and the cutoff is half the tolerance below `min_share`.
    """
    cutoff = min_share - tolerance / 2
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    top_k = math.ceil(1 / (min_share - tolerance))
    return (
        facts.filter("product_key IS NOT NULL")
        .selectExpr(
            f"approx_top_k(product_key, {top_k}, {max_items_tracked}) AS leaders",
            "count(*) AS total_lines",
        )
        .selectExpr("inline(leaders) AS (product_key, estimated_lines)", "total_lines")
        .filter(f"estimated_lines >= total_lines * {cutoff}D")
    )
