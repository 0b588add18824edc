"""Compare basket analyses with brute-force results, using block sizes small enough to split some or all baskets."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_final_plan, create_df
from tillhouse.analytics import copurchase
from tillhouse.analytics.baskets import Baskets
from tillhouse.analytics.bundles import find_frequent_itemsets
from tillhouse.operators.pairs import join_skewed_groups
from tillhouse.scratch import materialize

_rng = random.Random(0)
BASKETS = [
    *(
        set(_rng.choices([1, 1, 1, 2, 2, 3, *range(-2, 25)], k=_rng.randint(1, 5)))
        for _ in range(60)
    ),
    *(set(_rng.sample(range(40), size)) for size in (7, 9, 12)),
    *[set(range(30, 38))] * 2,
    set(range(100, 110)),
    {500},
]
PAIR_COUNTS = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))


@pytest.fixture(scope="module")
def facts(spark):
    lines = [
        (order_id, product)
        for order_id, basket in enumerate(BASKETS)
        for product in basket
    ]
    edge_case_lines = [
        (None, 1),
        (None, 2),
        (0, None),
        (999, None),
        *lines[:9],
        *lines[-1:] * 9,
    ]
    return create_df(
        spark, "order_id bigint, product_key bigint", lines + edge_case_lines
    )


@pytest.mark.parametrize("block_rows", [100, 6, 1])
def test_top_copurchases_match_brute_force(facts, block_rows):
    basket_counts = Counter(product for basket in BASKETS for product in basket)
    expected = []
    for product in basket_counts:
        ranked = sorted(
            (-count, partner)
            for (antecedent, partner), count in PAIR_COUNTS.items()
            if antecedent == product
        )
        for rank, (neg_count, partner) in enumerate(ranked[:5], start=1):
            confidence = -neg_count / basket_counts[product]
            expected.append(
                (
                    product,
                    rank,
                    partner,
                    -neg_count,
                    confidence,
                    confidence * len(BASKETS) / basket_counts[partner],
                )
            )
    assert_same_rows(
        copurchase.find_top_copurchases(Baskets(facts, block_rows)), expected
    )


@pytest.mark.parametrize(
    ("block_rows", "iterations", "max_broadcast"),
    [(100, 20, 1000), (6, 6, 0), (1, 2, 1000)],
)
def test_pagerank_matches_brute_force(
    facts, monkeypatch, block_rows, iterations, max_broadcast
):
    monkeypatch.setattr(copurchase, "MAX_BROADCAST_SCORES", max_broadcast)
    weights = defaultdict(dict)
    for (product, partner), count in PAIR_COUNTS.items():
        weights[product][partner] = count
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        score_per_weight = {
            product: scores[product] / sum(weights[product].values())
            for product in weights
        }
        scores = {
            product: 0.15 / len(weights)
            + 0.85
            * sum(
                score_per_weight[partner] * count for partner, count in partners.items()
            )
            for product, partners in weights.items()
        }
    pagerank_df = copurchase.compute_copurchase_pagerank(
        Baskets(facts, block_rows), iterations
    )
    assert_same_rows(
        pagerank_df,
        [(product, len(weights[product]), score) for product, score in scores.items()],
    )


@pytest.mark.parametrize(("needed", "block_rows"), [(2, 100), (3, 4)])
def test_frequent_itemsets_match_brute_force(facts, needed, block_rows):
    counts = Counter(
        itemset
        for basket in BASKETS
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(BASKETS))
        for itemset, count in counts.items()
        if count >= needed
    ]
    assert_same_rows(
        find_frequent_itemsets(facts, needed, block_rows=block_rows), expected
    )


def test_very_large_orders_avoid_pair_enumeration(spark):
    """Enumerating the product pairs in these two orders would produce billions of rows."""
    large_orders_df = spark.range(50_000).selectExpr(
        "stack(2, -1L, id, -2L, id + 25000) AS (order_id, product_key)"
    )
    small_orders_df = spark.range(4).selectExpr("stack(2, id, 0L, id, 9L)")
    baskets = Baskets(large_orders_df.union(small_orders_df))

    top_copurchases_df = copurchase.find_top_copurchases(baskets, count=1).filter(
        "product_key IN (0, 1, 30000, 60000)"
    )
    assert_same_rows(
        top_copurchases_df.select("partner_key", "together"),
        [(9, 5), (0, 1), (25_000, 2), (25_000, 1)],
    )
    pagerank_df = copurchase.compute_copurchase_pagerank(baskets, iterations=1)
    assert_same_rows(
        pagerank_df.groupBy("partners").count(), [(49_999, 50_000), (74_999, 25_000)]
    )
    assert_same_rows(
        find_frequent_itemsets(large_orders_df.union(small_orders_df)),
        [("0,9", 2, 5, 5 / 6)],
    )


def test_many_large_overlapping_baskets(spark):
    incidence = np.random.default_rng(0).random((16, 700)) < 0.8
    facts = create_df(
        spark, "order_id bigint, product_key bigint", np.argwhere(incidence).tolist()
    )
    cooccurrence = incidence.T.astype(int) @ incidence * (1 - np.eye(700, dtype=int))
    baskets = Baskets(facts)
    expected = [
        (product, partner)
        for product in range(700)
        for partner in np.argsort(-cooccurrence[product], kind="stable")[:5]
    ]
    assert_same_rows(
        copurchase.find_top_copurchases(baskets).select("product_key", "partner_key"),
        expected,
    )
    assert_same_rows(
        baskets.partner_counts(),
        zip(range(700), (cooccurrence > 0).sum(axis=1), cooccurrence.sum(axis=1)),
    )


def test_frequent_itemsets_when_large_basket_count_exceeds_min_support(spark):
    """Each grid row and column is a basket, so within the grid every product is frequent but no pair is."""
    grid_df = spark.range(3600).selectExpr(
        "stack(2, id DIV 60, id, 100 + id % 60, id) AS (order_id, product_key)"
    )
    facts = grid_df.union(
        create_df(
            spark,
            "order_id bigint, product_key bigint",
            [(-1, 0), (-1, 1), (-1, 2), (-1, 61)],
        )
    )
    itemsets_df = find_frequent_itemsets(facts, min_baskets=2, block_rows=16).select(
        "product_keys", "baskets"
    )
    assert_same_rows(
        itemsets_df, [(keys, 2) for keys in ("0,1", "0,2", "1,2", "1,61", "0,1,2")]
    )


def test_skew_join_distributes_large_basket_across_partitions(spark):
    basket_df = spark.range(0, 2000, 1, 1).selectExpr(
        "1 AS order_id", "2000 AS size", "id"
    )
    pairs_df = join_skewed_groups(
        basket_df, basket_df.withColumnRenamed("id", "partner"), ["order_id"]
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000**2 and max(partition_sizes) < 2000**2 / 3


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_pagerank_iterations_do_not_shuffle_baskets(
    facts, like_a_cluster, monkeypatch, max_broadcast
):
    plans = []

    def record_plan_and_materialize(df, name):
        if name == "scores":
            plans.append(get_final_plan(df).rpartition("\n+- == Initial Plan ==")[0])
        return materialize(df, name)

    monkeypatch.setattr(copurchase, "materialize", record_plan_and_materialize)
    monkeypatch.setattr(copurchase, "MAX_BROADCAST_SCORES", max_broadcast)
    copurchase.compute_copurchase_pagerank(Baskets(facts), iterations=2)
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", "".join(plans))) == {
        "product_key"
    }


def test_pagerank_is_independent_of_resident_basket_size_limit(facts, monkeypatch):
    baskets = Baskets(facts)
    expected = copurchase.compute_copurchase_pagerank(baskets, iterations=3).collect()
    monkeypatch.setattr(copurchase, "_LARGEST_RESIDENT_BASKET", 7)
    assert_same_rows(
        copurchase.compute_copurchase_pagerank(baskets, iterations=3), expected
    )


def test_anchor_lookup_does_not_reshuffle_pairs(facts, like_a_cluster):
    plan = get_final_plan(copurchase.find_top_copurchases(Baskets(facts)))
    assert not re.search(r"Exchange hashpartitioning\(anchor#\w+, partner", plan)


@pytest.mark.parametrize(
    ("seed", "count", "block_rows"), [(0, 1, 100), (1, 3, 12), (2, 5, 4)]
)
def test_top_copurchases_with_bundled_products_and_equal_basket_sizes(
    spark, seed, count, block_rows
):
    rng = random.Random(seed)
    product_keys = iter(rng.sample(range(-200, 200), 400))
    bundles = [
        [next(product_keys) for _ in range(rng.choice([1, 1, 1, 2, 8]))]
        for _ in range(40)
    ]
    orders = [
        [key for bundle in rng.sample(bundles, rng.randint(1, 4)) for key in bundle]
        for _ in range(45)
    ]
    lines = [
        (order_id, key) for order_id, basket in enumerate(orders) for key in basket
    ]
    edge_case_lines = [*lines[::3], *[(None, lines[0][1]), (0, None), (99, None)] * 20]
    baskets = Baskets(
        create_df(
            spark, "order_id bigint, product_key bigint", lines + edge_case_lines
        ),
        block_rows,
    )

    candidates = defaultdict(list)
    for (key, partner), pair_count in Counter(
        pair for basket in orders for pair in permutations(basket, 2)
    ).items():
        candidates[key].append((-pair_count, partner))
    expected = [
        (key, partner, -neg_count)
        for key in candidates
        for neg_count, partner in sorted(candidates[key])[:count]
    ]
    top_copurchases_df = copurchase.find_top_copurchases(baskets, count)
    assert_same_rows(
        top_copurchases_df.select("product_key", "partner_key", "together"), expected
    )
    assert baskets.count() == len(orders)


@pytest.mark.parametrize(
    ("lines", "count"),
    [([], 0), ([(None, 1), (None, 2), (1, None)], 0), ([(1, 5)] * 3, 1)],
)
def test_empty_null_or_single_product_input_has_no_copurchases(spark, lines, count):
    baskets = Baskets(
        create_df(spark, "order_id bigint, product_key bigint", lines), block_rows=2
    )
    assert (baskets.count(), copurchase.find_top_copurchases(baskets).collect()) == (
        count,
        [],
    )
