"""Cluster similar items into connected components without enumerating all pairs in each candidate bucket.

The result is identical to an all-pairs comparison within every bucket. Each member is first compared with a single
pivot, which resolves a group of duplicates with one comparison per duplicate. After that, members are compared only
if they are still in different groups and their sizes are compatible with a match.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import find_connected_components
from tillhouse.operators.groups import join_group_summary
from tillhouse.scratch import materialize, materialize_and_release
from tillhouse.session import get_shuffle_partitions

_TILE_MEMBERS = 256


def find_candidate_buckets(items: DataFrame) -> DataFrame:
    """Explode the `buckets` of each `node` and return the members of buckets whose size (`crowd`) is at least two."""
    members = items.selectExpr("node", "explode(buckets) AS bucket")
    bucket_sizes = (
        members.groupBy("bucket").agg(F.expr("count(*) AS crowd")).filter("crowd > 1")
    )
    return materialize_and_release(
        join_group_summary(members, bucket_sizes.hint("shuffle_hash"), ["bucket"]),
        "crowded",
    )


def cluster_similar_nodes(
    members: DataFrame,
    contents: DataFrame,
    similar: str,
    refine_buckets: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each linked `node` to its `root`, the lowest node in its group. Roots themselves are omitted.

    `members` comes from `find_candidate_buckets`, and `contents` holds their `content`. `similar` is the SQL predicate
    on `content` and `other_content` that defines a link. `refine_buckets` takes the members still unresolved after the
    pivot pass, with their roots. It returns them with a `size`, and the `smallest` and `largest` size of a possible
    match in that bucket. It may reassign them to finer buckets, as long as every similar pair from different groups
    shares a bucket and satisfies its size bounds.
    """
    verify = partial(_verify_pairs, contents, similar)
    non_pivots = materialize(_with_pivots(members).filter("node != pivot"), "followers")
    roots = find_connected_components(
        verify(non_pivots.selectExpr("node", "pivot AS other"))
    )
    unresolved = materialize(
        _filter_multi_group_buckets(non_pivots, roots), "unsettled"
    )
    if unresolved.isEmpty():
        return roots
    edges = materialize(
        verify(
            _generate_cross_group_pairs(
                materialize(refine_buckets(unresolved), "narrowed")
            )
        ),
        "links",
    )
    return roots if edges.isEmpty() else find_connected_components(roots.union(edges))


def merge_similar_groups(
    roots: DataFrame, pairs: DataFrame, contents: DataFrame, similar: str
) -> DataFrame:
    """Merge groups connected by similar `pairs` of `node` and `other`, and return the updated `roots`.

    Each node's pair with the most `hits` is verified first. Remaining pairs are compared only if they still span
    different groups.
    """
    num_partitions = get_shuffle_partitions(pairs.sparkSession)

    def verify_and_merge(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        # Pairs are small but expensive to compare, so AQE would coalesce them into too few partitions.
        edges = materialize_and_release(
            _verify_pairs(contents, similar, pairs.repartition(num_partitions, "node")),
            "links",
        )
        return (
            roots if edges.isEmpty() else find_connected_components(roots.union(edges))
        )

    top_pairs = pairs.groupBy("node").agg(
        F.expr("max(struct(hits, other)).other AS other")
    )
    roots = verify_and_merge(roots, top_pairs)
    remaining = with_roots(pairs.join(top_pairs, ["node", "other"], "left_anti"), roots)
    remaining = remaining.join(
        roots.selectExpr("node AS other", "root AS other_root"), "other", "left"
    )
    return verify_and_merge(
        roots,
        remaining.filter("root != coalesce(other_root, other)").select("node", "other"),
    )


def with_roots(items: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each item's `node`. An unlinked node is its own root."""
    return items.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _verify_pairs(contents: DataFrame, similar: str, pairs: DataFrame) -> DataFrame:
    # Pivots are hot keys. Joining on them last lets AQE see the full size of the skewed partitions and split them.
    other_contents = contents.selectExpr("node AS other", "content AS other_content")
    return (
        pairs.distinct()
        .join(contents, "node")
        .join(other_contents, "other")
        .filter(similar)
        .select("node", "other")
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's `pivot`: the member with the largest total bucket size, usually the original of its copies."""
    node_totals = members.groupBy("node").agg(F.expr("sum(crowd) AS company"))
    pivots = (
        members.join(node_totals, "node")
        .groupBy("bucket")
        .agg(F.expr("max(struct(company, node)).node AS pivot"))
    )
    return join_group_summary(members, pivots, ["bucket"])


def _filter_multi_group_buckets(non_pivots: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-pivot members, with their roots, of buckets where they still span multiple groups."""
    members = non_pivots.filter("crowd > 2").join(roots, "node", "left")
    members = members.selectExpr("bucket", "node", "coalesce(root, node) AS root")
    multi_group_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(root) != max(root) AS mixed"))
        .filter("mixed")
    )
    return join_group_summary(members, multi_group_buckets, ["bucket"], "left_semi")


def _generate_cross_group_pairs(members: DataFrame) -> DataFrame:
    """Pair each member outside its bucket's largest group (`stray`) with size-compatible members of other groups.

    Members of the same size are salted into bounded tiles to spread the join across all partitions.
    """
    group_sizes = members.groupBy("bucket", "root").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, root)).root AS main")
    )
    members = materialize(
        join_group_summary(members, largest_groups, ["bucket"]).withColumn(
            "stray", F.expr("root != main")
        ),
        "strays",
    )
    tile_counts = members.groupBy("bucket", "size").agg(
        F.expr(f"ceil(count(*) / {_TILE_MEMBERS}) AS tiles")
    )
    salted_members = join_group_summary(
        members, tile_counts, ["bucket", "size"]
    ).selectExpr("*", "pmod(xxhash64(node), tiles) AS tile")
    probes = (
        join_group_summary(
            members.filter("stray").selectExpr("bucket", "struct(*) AS visitor"),
            tile_counts,
            ["bucket"],
        )
        .filter("size BETWEEN visitor.smallest AND visitor.largest")
        .selectExpr(
            "bucket", "size", "explode(sequence(0, tiles - 1)) AS tile", "visitor"
        )
    )
    join_keys = ["bucket", "size", "tile"]
    num_partitions = get_shuffle_partitions(members.sparkSession)
    return (
        probes.repartition(num_partitions, *join_keys)
        .join(salted_members.repartition(num_partitions, *join_keys), join_keys)
        .filter(
            "(NOT stray OR root < visitor.root) AND visitor.size BETWEEN smallest AND largest"
        )
        .selectExpr("node", "visitor.node AS other")
    )
