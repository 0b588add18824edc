"""Customer analytics: cohort retention, order gaps, RFM scores and identity resolution.

Windows partitioned by customer run over one row per month or day, so the date range bounds the partition
size, even for the guest account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.ordering import with_running_values
from tillhouse.scratch import materialize
from tillhouse.star import StarSchema

PLACEHOLDER_PHONES = ("000-000-0000",)


def filter_customer_lines(facts: DataFrame) -> DataFrame:
    """Return the order lines with a non-null customer and order date."""
    return facts.filter("user_key IS NOT NULL AND order_date IS NOT NULL")


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Group customers into cohorts by first order month and compute the share who buy in each later month."""
    return (
        filter_customer_lines(facts)
        .groupBy("user_key", F.expr("trunc(order_date, 'month') AS month"))
        .agg(money_sum("revenue").alias("revenue"))
        .selectExpr("*", "min(month) OVER (PARTITION BY user_key) AS cohort_month")
        .groupBy(
            "cohort_month",
            F.expr(
                "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_since"
            ),
        )
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def compute_order_gaps(facts: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum days between distinct order dates for customers with at least two."""
    return (
        filter_customer_lines(facts)
        .select("user_key", "order_date")
        .distinct()
        .selectExpr(
            "user_key",
            "datediff(order_date, lag(order_date) OVER (PARTITION BY user_key ORDER BY order_date)) AS gap",
        )
        .filter("gap IS NOT NULL")
        .groupBy("user_key")
        .agg(
            F.expr("count(*) + 1 AS order_days"),
            F.expr("avg(gap) AS mean_gap"),
            F.expr("median(gap) AS median_gap"),
            F.expr("max(gap) AS max_gap"),
        )
    )


def compute_rfm_scores(facts: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value as 1 + floor(num_buckets * share of buyers ranked strictly lower).

    Exact score thresholds are computed from a histogram of distinct values, which avoids sorting or
    joining the customer rows.
    """
    buyers = (
        filter_customer_lines(facts)
        .groupBy("user_key")
        .agg(
            F.expr("unix_date(max(order_date)) AS last_day"),
            F.expr("count(DISTINCT order_id) AS frequency"),
            F.zeroifnull(money_sum("revenue")).alias("monetary"),
        )
    )
    buyers = materialize(buyers, "buyers")
    buyer_count, latest_order_day = buyers.selectExpr(
        "count(*)", "coalesce(max(last_day), 0)"
    ).first()
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    histogram = (
        buyers.unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    thresholds = (
        with_running_values(
            histogram, ["measure"], ["value"], totals={"not_better": "count"}
        )
        .groupBy(
            "measure",
            F.expr(
                f"1 + {num_buckets} * (not_better - count) DIV {buyer_count} AS score"
            ),
        )
        .agg(F.expr("min(value) AS lowest"))
        .collect()
    )

    def build_score_expr(measure: str) -> str:
        score_exprs = [
            f"IF({measure} >= {row.lowest}, {row.score}, 1)"
            for row in thresholds
            if row.measure == measure
        ]
        return f"array_max(array({', '.join(['1', *score_exprs])}))"

    return buyers.selectExpr(
        "user_key",
        f"{latest_order_day} - last_day AS recency_days",
        "frequency",
        "monetary",
        *(
            f"{build_score_expr(measure)} AS {name}"
            for name, measure in measures.items()
        ),
    )


def resolve_identities(
    star: StarSchema, placeholder_phones: Sequence[str] = PLACEHOLDER_PHONES
) -> DataFrame:
    """Group accounts transitively by shared email or phone; return each with its group's lowest id, size and revenue.

    Each email or phone is represented by its lowest account id, and each account adds one edge between its
    two representatives. This avoids a pairwise join, even when a million accounts share a phone.
    """
    accounts = star.users.select("user_key", "user_id", "email", "phone")
    linked_accounts = accounts
    for contact_col, ignored_values in {
        "email": [""],
        "phone": ["", *placeholder_phones],
    }.items():
        shared_contacts = (
            accounts.filter(~F.col(contact_col).isin(ignored_values))
            .groupBy(contact_col)
            .agg(F.expr(f"IF(count(*) > 1, min(user_id), NULL) AS by_{contact_col}"))
            .filter(f"by_{contact_col} IS NOT NULL")
        )
        linked_accounts = join_group_summary(
            linked_accounts, shared_contacts, [contact_col], "left"
        ).drop(contact_col)
    linked_accounts = materialize(linked_accounts, "accounts")

    components = find_connected_components(
        linked_accounts.select("by_email", "by_phone")
    )
    nodes = linked_accounts.selectExpr(
        "user_key", "user_id", "coalesce(by_email, by_phone, user_id) AS node"
    )
    members = join_group_summary(nodes, components, ["node"], "left").selectExpr(
        "user_key", "user_id", "coalesce(root, node) AS group_id"
    )
    user_revenue = star.facts.groupBy("user_key").agg(
        money_sum("revenue").alias("revenue")
    )
    group_totals = (
        members.join(user_revenue, "user_key", "left")
        .groupBy("group_id")
        .agg(
            F.expr("count(*) AS group_size"),
            F.expr("coalesce(sum(revenue), 0) AS group_value"),
        )
    )
    return join_group_summary(members.drop("user_key"), group_totals, ["group_id"])
