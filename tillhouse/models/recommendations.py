"""Personalised product recommendations from customer preference segments.

Implicit matrix factorisation learns each customer's latent factors from all their purchases, and k-means clusters
the customers by those factors. A product's score is its share of the purchases in the customer's segment, smoothed
towards its global share where segment data is sparse. Each segment has one ranking of all products, so the cost of
a customer's exact top N is proportional to their purchases. Purchases are never self-joined or sampled.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import get_top_n_per_group
from tillhouse.operators.ordering import EVERY_ROW, number_rows, with_running_values
from tillhouse.scratch import cached, materialize
from tillhouse.session import partitions_for

_DEFAULT_FACTOR_BLOCKS = 4
_PURCHASES_PER_FACTOR_BLOCK = 32_000_000


def recommend(
    lines: DataFrame, count: int = 10, num_segments: int = 16, smoothing: float = 1.0
) -> DataFrame:
    """Return the top `count` unpurchased products for each customer in `lines`.

    Each segment has a prior of `smoothing` pseudo-counts per product, distributed by global popularity.
    """
    purchases = materialize(
        lines.select("user_key", "product_key").distinct(), "purchases"
    )
    total = purchases.count()
    if not total:
        return purchases.selectExpr(
            "user_key", "0 AS place", "product_key", "0D AS score"
        )
    products = number_rows(
        purchases.groupBy("product_key").count(), ["product_key"], {"item": EVERY_ROW}
    )
    customers = taste_segments(purchases, products.rows, num_segments, total)
    history = materialize(purchases.join(customers, "user_key"), "history")

    prior = products.rows.selectExpr(
        f"explode(sequence(0, {num_segments - 1})) AS segment",
        "product_key",
        f"count * {smoothing * products.counts['item'] / total}D AS weight",
    )
    contributions = prior.union(history.selectExpr("segment", "product_key", "1D"))
    weights = materialize(
        contributions.groupBy("segment", "product_key").agg(
            F.expr("sum(weight) AS weight")
        ),
        "weights",
    )
    totals = weights.groupBy("segment").agg(F.expr("sum(weight) AS total"))
    shares = weights.join(F.broadcast(totals), "segment").selectExpr(
        "*", "-weight AS falling"
    )
    rankings = with_running_values(
        shares, ["segment"], ["falling", "product_key"], totals={"rank": "1"}
    )

    # A segment's top `count` + `bought` products always include `count` that the customer hasn't purchased.
    # Only purchases within those ranks can displace a recommendation.
    exclusions = history.join(rankings, ["segment", "product_key"]).filter(
        f"rank <= {count} + bought"
    )
    exclusions = with_running_values(
        materialize(exclusions.select("user_key", "segment", "rank"), "in-the-way"),
        ["user_key"],
        ["rank"],
        totals={"step": "1"},
    ).filter(f"rank - step < {count}")
    candidates = customers.selectExpr(
        "user_key", "segment", f"explode(sequence(1L, {count})) AS rank"
    ).union(exclusions.selectExpr("user_key", "segment", f"{count} + step"))
    unpurchased = candidates.join(exclusions, ["user_key", "rank"], "left_anti").join(
        rankings, ["segment", "rank"]
    )
    top_products = get_top_n_per_group(unpurchased, ["user_key"], ["rank"], count)
    return top_products.selectExpr(
        "user_key", "place", "product_key", "weight / total AS score"
    )


def taste_segments(
    purchases: DataFrame, products: DataFrame, num_segments: int, total: int
) -> DataFrame:
    """Return each `user_key` with its `segment` and its count of the `total` purchases, as `bought`.

    `products` maps product keys to an `item` index, since ALS doesn't support long ids. ALS and k-means both depend
    on partitioning and row order, so their inputs are partitioned and sorted by value for reproducibility.
    """
    partitions = partitions_for(purchases.sparkSession, total)
    buyers = materialize(
        purchases.groupBy("user_key").agg(F.expr("count(*) AS bought")), "buyers"
    )
    users = number_rows(buyers, ["user_key"], {"user": EVERY_ROW}).rows
    ratings = (
        purchases.join(users, "user_key")
        .join(products, "product_key")
        .selectExpr("user", "item", "1 AS rating")
    )
    als = ALS(
        rank=num_segments, implicitPrefs=True, alpha=10, regParam=0.1, maxIter=8, seed=0
    )
    with cached(_repartition_and_sort(ratings, partitions, "user", "item")) as ratings:
        factors = (
            als.setNumBlocks(choose_num_factor_blocks(total, partitions))
            .fit(ratings)
            .userFactors
        )
    vectors = factors.select(
        F.col("id").alias("user"), array_to_vector("features").alias("taste")
    )
    embeddings = materialize(
        Normalizer(inputCol="taste", outputCol="features")
        .transform(vectors)
        .drop("taste"),
        "tastes",
    )
    with cached(_repartition_and_sort(embeddings, partitions, "user")) as points:
        kmeans_model = KMeans(
            k=num_segments, predictionCol="segment", seed=0, solver="row"
        ).fit(points)
    customers = kmeans_model.transform(embeddings).join(users, "user")
    return materialize(customers.select("user_key", "segment", "bought"), "segments")


def choose_num_factor_blocks(num_purchases: int, partitions: int) -> int:
    """Choose a small number of ALS blocks, adding more only if a block would exceed a task's memory.

    Every iteration sends each factor to all blocks that use it. If the block count scaled with the customers
    and products, the shuffle would grow with both the block count and the data size.
    """
    return max(
        min(partitions, _DEFAULT_FACTOR_BLOCKS),
        -(-num_purchases // _PURCHASES_PER_FACTOR_BLOCK),
    )


def _repartition_and_sort(rows: DataFrame, partitions: int, *keys: str) -> DataFrame:
    return rows.repartition(partitions, *keys).sortWithinPartitions(*keys)
