"""Product co-occurrence counts over baskets, where a basket is the set of distinct products in an order.

A single order (a bulk import, a default order id) may contain the whole catalogue, so baskets of all sizes use one
algorithm that minimizes pair generation. Products that appear in exactly the same baskets are collapsed into one
*profile*. A profile's largest basket is its *anchor*. All products in the anchor are known to co-occur with the
profile, so those pairs are never enumerated. Pairs from its other baskets are generated in blocks distributed across
all tasks, and are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import join_group_summary, get_top_n_per_group
from tillhouse.operators.pairs import BLOCK_ROWS, join_skewed_groups
from tillhouse.scratch import materialize


def get_basket_items(facts: DataFrame) -> DataFrame:
    return (
        facts.filter("order_id IS NOT NULL AND product_key IS NOT NULL")
        .select("order_id", "product_key")
        .distinct()
    )


class Baskets:
    """Basket co-occurrence statistics.

    `members` has one row per basket and product, with the basket `size`. `block_rows` affects task size, not results.
    """

    def __init__(self, facts: DataFrame, block_rows: int = BLOCK_ROWS):
        items = get_basket_items(facts)
        basket_sizes = items.groupBy("order_id").agg(F.expr("count(*) AS size"))
        self.members = materialize(
            join_group_summary(items, basket_sizes, ["order_id"]), "members"
        )
        profiles = self.members.groupBy("product_key").agg(
            F.expr(
                "array(bit_xor(xxhash64(1, order_id)), bit_xor(xxhash64(2, order_id))) AS digest"
            ),
            F.expr("max_by(order_id, (size, order_id)) AS anchor"),
            F.expr("max(size) AS anchor_size"),
            F.expr("count(*) AS baskets"),
            F.expr("sum(size - 1) AS weight"),
        )
        profiles = materialize(profiles, "digests")
        # Every pair row includes a profile id, so use a product key, which is much smaller than the digest.
        profile_ids = profiles.groupBy("digest").agg(
            F.expr("min(product_key) AS profile")
        )
        self._profiles = materialize(
            join_group_summary(profiles, profile_ids, ["digest"]).drop("digest"),
            "profiles",
        )
        self._block_rows = block_rows

    def count(self) -> int:
        return (
            self.members.groupBy("size")
            .count()
            .selectExpr("coalesce(sum(count DIV size), 0)")
            .first()[0]
        )

    def per_product(self) -> DataFrame:
        """Return the number of `baskets` that contain each product."""
        return self._profiles.select("product_key", "baskets")

    def best_partners(self, top_n: int) -> DataFrame:
        """Return at least each product's `top_n` partners by shared baskets (`together`), breaking ties by lower key."""
        # Keep one extra candidate, because each product appears among the partners of its own profile.
        limit = top_n + 1
        partners = self._profiles.selectExpr(
            "anchor", "profile AS partner", "product_key AS partner_key"
        )
        top_per_anchor = get_top_n_per_group(
            partners, ["anchor"], ["partner_key"], limit
        )
        top_per_profile = get_top_n_per_group(
            partners, ["partner"], ["partner_key"], limit
        )

        # A profile's id is its lowest product key, so the top partners always belong to the top-ranked profiles.
        profiles = self._profiles.filter("product_key = profile")
        top_pairs = get_top_n_per_group(
            self._beyond_anchor(), ["profile"], [F.desc("together"), "partner"], top_n
        )
        top_pairs = top_pairs.drop("place").union(
            profiles.selectExpr("profile", "profile AS partner", "baskets")
        )
        profile_matches = join_group_summary(
            top_pairs, top_per_profile, ["partner"]
        ).select("profile", "partner_key", "together")
        anchor_matches = join_group_summary(
            profiles, top_per_anchor, ["anchor"]
        ).selectExpr("profile", "partner_key", "1L")
        matches = profile_matches.union(anchor_matches).groupBy(
            "profile", "partner_key"
        )
        matches = matches.agg(F.expr("max(together) AS together"))
        candidates = get_top_n_per_group(
            matches, ["profile"], [F.desc("together"), "partner_key"], limit
        )
        pairs = join_group_summary(self._profiles, candidates, ["profile"]).filter(
            "product_key != partner_key"
        )
        return pairs.select("product_key", "partner_key", "together")

    def partner_counts(self) -> DataFrame:
        """Return each product's degree (`partners`) and its shared baskets summed over all partners (`weight`).

        Only a distinct count of partners is needed, so each row packs 64 consecutive keys into one bitmap word.
        """
        bitmaps = self.members.selectExpr(
            "order_id",
            "size",
            "shiftright(product_key, 6) AS word",
            "shiftleft(1L, int(product_key & 63)) AS bits",
        ).filter("size > 1")
        partner_bitmaps = (
            join_skewed_groups(
                self._other_baskets(), bitmaps, ["order_id"], self._block_rows
            )
            .groupBy("profile", "anchor", "word")
            .agg(F.expr("bit_or(bits) AS met"))
        )
        anchors = self._profiles.selectExpr("anchor AS order_id")
        anchor_bitmaps = (
            bitmaps.join(anchors, "order_id", "left_semi")
            .groupBy(F.col("order_id").alias("anchor"), "word")
            .agg(F.expr("bit_or(bits) AS held"))
        )
        non_anchor_counts = (
            partner_bitmaps.join(anchor_bitmaps, ["anchor", "word"], "left")
            .groupBy("profile")
            .agg(F.expr("sum(bit_count(met & ~coalesce(held, 0))) AS count"))
        )
        return join_group_summary(
            self._profiles, non_anchor_counts, ["profile"], "left"
        ).selectExpr(
            "product_key", "anchor_size - 1 + coalesce(count, 0) AS partners", "weight"
        )

    def _shared_baskets(self) -> DataFrame:
        """Return each profile's baskets of two or more products, looked up through its representative product."""
        return (
            self.members.filter("size > 1")
            .join(self._profiles.filter("product_key = profile"), "product_key")
            .select("profile", "anchor", "anchor_size", "order_id", "size")
        )

    def _other_baskets(self) -> DataFrame:
        """Return each profile's multi-product baskets, excluding its anchor."""
        return self._shared_baskets().filter("order_id != anchor")

    def _beyond_anchor(self) -> DataFrame:
        """Count shared baskets (`together`) per profile pair, excluding pairs that share only a common anchor.

        Each pair is counted once, from the side with the larger anchor, and then emitted in both directions. That
        anchor can contain the partner only if it is also the partner's anchor, so no membership lookup is needed.
        """
        column_mapping = {
            "profile": "partner",
            "anchor": "partner_anchor",
            "anchor_size": "partner_anchor_size",
        }
        partners = self._shared_baskets().withColumnsRenamed(column_mapping)
        pair_counts = (
            join_skewed_groups(
                self._other_baskets(), partners, ["order_id"], self._block_rows
            )
            .filter(
                "(anchor_size, anchor, profile) > (partner_anchor_size, partner_anchor, partner)"
            )
            .groupBy(
                "profile",
                "partner",
                F.expr("int(anchor = partner_anchor) AS in_anchor"),
            )
            .agg(F.expr("count(*) AS in_others"))
        )
        return pair_counts.selectExpr(
            "stack(2, profile, partner, partner, profile) AS (profile, partner)",
            "in_anchor + in_others AS together",
        )
