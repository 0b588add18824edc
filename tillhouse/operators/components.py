"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import join_group_summary
from tillhouse.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the component's minimum node. Roots are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Paths shrink geometrically, the edge count never grows, and no
    node's neighbours are collected into a single task.
    """
    links = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    links = materialize(links.distinct(), "links")
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link to the minimum neighbour of its root."""
    next_roots = _get_min_roots(links).withColumnRenamed("node", "root")
    return join_group_summary(links, next_roots, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and link its other roots to that one."""
    return (
        join_group_summary(links, _get_min_roots(links), ["node"])
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether no `node` has multiple roots or is itself a root."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(has_root) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
