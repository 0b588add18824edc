"""Frequent itemset mining to find candidates for product bundles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import get_basket_items
from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.pairs import BLOCK_ROWS, join_skewed_groups
from tillhouse.scratch import materialize

# An itemset is stored as a sorted prefix (`base`) plus its highest product key (`added`).
_ITEMSET_COLUMNS = ["base", "added"]
_PREFIX_JOIN_KEYS = ["order_id", "base"]


def find_frequent_itemsets(
    facts: DataFrame,
    min_baskets: int = 5,
    support_divisor: int = 10_000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find all itemsets of two or more products in at least `min_baskets` and 1 / `support_divisor` of all baskets.

    As in Apriori, each pass extends only the frequent itemsets, by one product. Counting is a plain
    aggregation, so unlike an FP-tree it can combine map-side and spill to disk. Baskets are never
    collected into a single row: their frequent itemsets are paired in blocks, regardless of basket size.
    """
    items = materialize(get_basket_items(facts), "items")
    basket_count = items.selectExpr("count(DISTINCT order_id)").first()[0]
    min_support_count = max(min_baskets, -(-basket_count // support_divisor))

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        support_counts = candidates.groupBy(*_ITEMSET_COLUMNS).agg(
            F.expr("count(*) AS baskets")
        )
        return materialize(
            support_counts.filter(f"baskets >= {min_support_count}"), "sets"
        )

    candidates = items.selectExpr(
        "order_id", "array()::array<bigint> AS base", "product_key AS added"
    )
    levels = [filter_frequent(candidates)]
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while levels[-1].count() > len(levels):
        candidates = _generate_candidate_itemsets(
            candidates.join(levels[-1], _ITEMSET_COLUMNS, "left_semi"), block_rows
        )
        levels.append(filter_frequent(candidates))

    itemsets = reduce(DataFrame.union, levels).filter("size(base) > 0")
    return itemsets.selectExpr(
        "array_join(concat(base, array(added))::array<string>, ',') AS product_keys",
        "size(base) + 1 AS set_size",
        "baskets",
        f"baskets / {basket_count} AS support",
    )


def _generate_candidate_itemsets(itemsets: DataFrame, block_rows: int) -> DataFrame:
    """Generate each basket's next-level candidates by pairing its frequent itemsets that share a prefix (`base`)."""
    itemsets = materialize(itemsets, "held")
    group_sizes = (
        itemsets.groupBy(*_PREFIX_JOIN_KEYS)
        .agg(F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    prefix_groups = materialize(
        join_group_summary(itemsets, group_sizes, _PREFIX_JOIN_KEYS), "siblings"
    )
    return (
        join_skewed_groups(
            prefix_groups.withColumnRenamed("added", "lower"),
            prefix_groups,
            _PREFIX_JOIN_KEYS,
            block_rows,
        )
        .filter("lower < added")
        .selectExpr("order_id", "concat(base, array(lower)) AS base", "added")
    )
