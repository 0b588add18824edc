import random
from itertools import combinations

from tests.llm.groups import find_component_roots
from tests.support import create_df
from tillhouse.llm import linking


def test_clusters_match_pairwise_comparison_within_buckets(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(linking, "_TILE_MEMBERS", 3)
    rng = random.Random(0)
    rows = [
        (node, rng.randrange(700), [rng.randrange(3), rng.randrange(3, 90)])
        for node in range(400)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if abs(a[1] - b[1]) <= 4 and set(a[2]) & set(b[2])
    ]
    expected = {
        node: root
        for node, root in find_component_roots(range(400), edges).items()
        if node != root
    }

    df = create_df(spark, "node long, content long, buckets array<long>", rows)

    def add_size_bounds(nodes_df):
        sizes_df = nodes_df.join(
            df.selectExpr("node", "content DIV 50 AS size"), "node"
        )
        return sizes_df.selectExpr("*", "size - 1 AS smallest", "size + 1 AS largest")

    members_df = linking.find_candidate_buckets(df)
    contents_df = df.drop("buckets")
    roots_df = linking.cluster_similar_nodes(
        members_df, contents_df, "abs(content - other_content) <= 4", add_size_bounds
    )
    assert dict(roots_df.collect()) == expected
