"""Cross-selling analysis: top co-purchased products and PageRank on the co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import Baskets
from tillhouse.operators.groups import join_group_summary, get_top_n_per_group
from tillhouse.scratch import cached, materialize
from tillhouse.session import session_settings

# Broadcast up to this many scores (16 bytes each); above that, use a shuffle join.
MAX_BROADCAST_SCORES = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 5
_MEMBERS_PER_SHARD = 8_000_000
_LARGEST_RESIDENT_BASKET = 10_000


def find_top_copurchases(baskets: Baskets, count: int = 5) -> DataFrame:
    """Return each product's top co-purchased products with confidence and lift, breaking ties by lower key."""
    top_pairs = get_top_n_per_group(
        baskets.best_partners(count),
        ["product_key"],
        [F.desc("together"), "partner_key"],
        count,
    )
    basket_counts = baskets.per_product()
    top_pairs = join_group_summary(
        top_pairs.join(basket_counts, "product_key"),
        basket_counts.toDF("partner_key", "partner_baskets"),
        ["partner_key"],
    )
    return top_pairs.selectExpr(
        "product_key",
        "place",
        "partner_key",
        "together",
        "together / baskets AS confidence",
        f"together / baskets / (partner_baskets / {baskets.count()}) AS lift",
    )


def compute_copurchase_pagerank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each co-purchased product's degree (`partners`) and PageRank `score`, weighted by shared baskets.

    Scores propagate through baskets instead of product pairs, so each iteration is linear in the number of order
    lines. A product receives the sum of all contributions to its basket, minus its own.

    Baskets are partitioned into shards once and cached. Each iteration transfers only one score and one partial sum
    per product and shard. Baskets that are too large for one task are aggregated through a shuffle instead.
    """
    spark = baskets.members.sparkSession
    items = baskets.members.filter(f"size BETWEEN 2 AND {_LARGEST_RESIDENT_BASKET}")
    oversized_baskets = baskets.members.filter(f"size > {_LARGEST_RESIDENT_BASKET}")
    has_oversized_baskets = not oversized_baskets.isEmpty()
    shards = max(
        spark.sparkContext.defaultParallelism, items.count() // _MEMBERS_PER_SHARD + 1
    )
    items = items.selectExpr(
        f"int(pmod(xxhash64(order_id), {shards})) AS shard", "order_id", "product_key"
    )
    product_shards = (
        items.select("product_key", "shard").distinct().groupBy("product_key")
    )
    product_shards = product_shards.agg(F.expr("collect_list(shard) AS shards"))
    products = materialize(
        baskets.partner_counts()
        .filter("weight > 0")
        .join(product_shards, "product_key", "left"),
        "network",
    )
    product_count = max(products.count(), 1)

    scores = products.selectExpr("product_key", f"1 / {product_count} AS score")
    new_score = F.expr(
        f"{(1 - damping) / product_count}D + {damping}D * sum(flow) AS score"
    )
    with (
        session_settings(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ),
        cached(
            items.repartitionById(shards, "shard").sortWithinPartitions(
                "shard", "order_id"
            )
        ) as sharded_items,
    ):
        # Populate the cache first; only then does the planner use its partitioning and sort order.
        sharded_items.count()
        for remaining in reversed(range(iterations)):
            contribs = products.join(scores, "product_key").selectExpr(
                "product_key", "shards", "score / weight AS share"
            )
            flows = _compute_colocated_flows(
                sharded_items,
                contribs,
                shards,
                broadcast=product_count <= MAX_BROADCAST_SCORES,
            )
            if has_oversized_baskets:
                flows = flows.union(
                    _compute_shuffled_flows(oversized_baskets, contribs)
                )
            scores = flows.groupBy("product_key").agg(new_score)
            # With oversized baskets each iteration reads the scores several times, so truncate the lineage
            # every time to avoid exponential plan growth.
            if has_oversized_baskets or remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores, "scores")
    return products.join(scores, "product_key").select(
        "product_key", "partners", "score"
    )


def _compute_colocated_flows(
    sharded_items: DataFrame, contribs: DataFrame, shards: int, broadcast: bool
) -> DataFrame:
    """Compute the `flow` each item receives from the rest of its basket, without shuffling or sorting the items."""
    if broadcast:
        joined = sharded_items.join(F.broadcast(contribs.drop("shards")), "product_key")
    else:
        shard_contribs = contribs.selectExpr(
            "explode(shards) AS shard", "product_key", "share"
        )
        joined = sharded_items.join(
            shard_contribs.repartitionById(shards, "shard").hint("shuffle_hash"),
            ["shard", "product_key"],
        )
    return joined.selectExpr(
        "product_key", "sum(share) OVER (PARTITION BY shard, order_id) - share AS flow"
    )


def _compute_shuffled_flows(items: DataFrame, contribs: DataFrame) -> DataFrame:
    joined = items.join(contribs, "product_key")
    basket_totals = joined.groupBy("order_id").agg(F.expr("sum(share) AS total"))
    return join_group_summary(joined, basket_totals, ["order_id"]).selectExpr(
        "product_key", "total - share AS flow"
    )
