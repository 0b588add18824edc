from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, get_final_plan, create_df
from tillhouse.plans import monthly_summary
from tillhouse.reports import analysis, dashboard, queries
from tillhouse.sources.folder import read_star, read_table
from tillhouse.star import StarSchema

SORT_COLUMNS = {
    "monthly_revenue": ["year", "month"],
    "revenue_trend": ["year", "month"],
    "yearly_revenue": ["year"],
    "category_revenue": ["total_revenue"],
    "category_performance": ["revenue"],
    "product_revenue": ["total_revenue"],
    "product_ranking": ["revenue"],
    "best_rated_products": ["rating"],
    "customer_summary": ["lifetime_value"],
    "customer_values": ["lifetime_value"],
    "discount_impact": ["discount_pct"],
    "discount_analysis": ["discount_pct"],
    "recent_orders": ["order_date", "order_id", "product", "revenue"],
}


@pytest.mark.parametrize("limit", [1, 3, 4, 9])
def test_recent_orders_extends_lookback_past_lines_with_unmatched_customers(
    spark, limit
):
    today = date(2023, 1, 1)
    ages_and_users = [(0, 2)] * 20 + [(0, 1), (3, 1), (80, 1), (500, 1), (900, 1)]
    lines = [
        dict(
            order_line_id=index,
            order_id=age,
            user_key=user,
            product_key=1,
            order_date=today - timedelta(age),
        )
        for index, (age, user) in enumerate(ages_and_users)
    ]
    star = StarSchema.of(
        fact_orders=create_df(spark, "fact_orders", lines),
        dim_user=create_df(spark, "dim_user", [{"user_key": 1}]),
        dim_product=create_df(spark, "dim_product", [{"product_key": 1}]),
    )
    assert [row.order_id for row in dashboard.recent_orders(star, limit).collect()] == [
        0,
        3,
        80,
        500,
        900,
    ][:limit]


def test_refresh_summary_rewrites_only_affected_months(spark, odd_dir, tmp_path):
    facts_df, batch_df = (
        read_table(spark, odd_dir, name)
        for name in ("fact_orders", "fact_orders_staging")
    )
    summary = monthly_summary.get_summary_table(spark, str(tmp_path))
    monthly_summary.store_summary(summary, facts_df)
    (initial_dir,) = summary.current_folders()

    monthly_summary.refresh_summary(summary, facts_df, batch_df)
    unchanged_dir, new_dir = summary.current_folders()
    assert unchanged_dir == initial_dir
    assert_same_rows(
        spark.read.parquet(new_dir).select("month_start"),
        [(date(2022, 12, 1),), (date(2023, 2, 1),)],
    )

    refreshed_rows = summary.read().collect()
    monthly_summary.refresh_summary(summary, facts_df, batch_df)
    assert_same_rows(summary.read(), refreshed_rows)


def test_postgresql_casts_preserve_decimal_places(spark, odd_dir):
    statement = """
        -- an analyst's query
        SELECT ROUND(12.567::numeric, 2), 12.56::NUMERIC(3,1), CONCAT(2021, '-', LPAD(3::text, 2, '0')), 'a::text'
    """
    assert read_star(spark, odd_dir).sql(statement).first() == (
        Decimal("12.57"),
        Decimal("12.6"),
        "2021-03",
        "a::text",
    )


def test_cast_translation_handles_block_comments_and_ansi_syntax(spark, odd_dir):
    statement = "SELECT /* analyst's */ ROUND(12.567::numeric, 2), ROUND(CAST(12.567 AS numeric), 2), '{x}';"
    assert read_star(spark, odd_dir).sql(statement).first() == (
        Decimal("12.57"),
        Decimal("12.57"),
        "{x}",
    )


def test_sql_preserves_existing_temp_views(spark, odd_dir):
    session = spark.newSession()
    session.range(1).createTempView("dim_user")
    star = read_star(session, odd_dir)
    assert (
        star.sql(
            "WITH known AS (SELECT user_key FROM dim_user) SELECT * FROM known"
        ).count()
        == star.users.count()
    )
    assert session.table("dim_user").columns == ["id"]


@pytest.mark.parametrize("sign", [1, -1])
def test_means_just_below_half_cent_avoid_double_rounding(spark, sign):
    """100,000 lines of 10.01 and 100,001 of 10.00 have a mean of 10.004999975."""
    amount = f"decimal({sign}) * IF(id < 100000, 10.01, 10.00)"

    def build_table(name, num_rows, *exprs):
        return (
            spark.range(num_rows)
            .selectExpr(*exprs)
            .to(create_df(spark, name, []).schema)
        )

    key_exprs = (
        "id AS order_id",
        "id AS user_key",
        "0 AS date_key",
        "int(id < 10000) AS product_key",
    )
    star = StarSchema.of(
        fact_orders=build_table(
            "fact_orders",
            200_001,
            *key_exprs,
            f"{amount} AS revenue",
            f"{amount} AS unit_price",
        ),
        dim_date=build_table(
            "dim_date", 1, "id AS date_key", "2023 AS year", "1 AS month"
        ),
        dim_user=build_table("dim_user", 200_001, "id AS user_key", "id AS user_id"),
        dim_product=build_table(
            "dim_product", 2, "id AS product_key", "4.0 + id * 0.1 AS rating"
        ),
    )
    means = (
        analysis.monthly_revenue(star).first().avg_line_revenue,
        analysis.yearly_revenue(star).first().avg_order_revenue,
        analysis.category_revenue(star).first().avg_price,
        dashboard.store_kpis(star).first().avg_line_revenue,
        dashboard.customer_kpis(dashboard.customer_values(star))
        .first()
        .avg_lifetime_value,
    )
    assert set(means) == {10 * sign}
    assert dashboard.category_performance(star).first().avg_rating == 4


def test_revenue_trend_prunes_unused_columns(spark, odd_dir):
    plan = get_final_plan(dashboard.revenue_trend(read_star(spark, odd_dir)))
    assert (
        "ReadSchema: struct<order_id:bigint,date_key:bigint,revenue:decimal(12,2)>"
        in plan
    )


def test_recent_orders_pushes_down_date_filter(spark, data_root, monkeypatch):
    original_newest_lines = dashboard.newest_lines
    captured_dfs = []

    def newest_lines_spy(*args, **kwargs):
        captured_dfs.append(original_newest_lines(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(dashboard, "newest_lines", newest_lines_spy)
    dashboard.recent_orders(read_star(spark, f"{data_root}/sf0.01"))
    plan = get_final_plan(captured_dfs[-1])
    assert "PushedFilters: [Or(IsNull(order_date),GreaterThan(order_date," in plan


def test_city_sales_uses_shuffled_hash_join_without_sorting(
    spark, odd_dir, like_a_cluster
):
    plan = get_final_plan(queries.adhoc_star_sql(spark, odd_dir))
    assert "ShuffledHashJoin [user_key" in plan and "Sort [user_key" not in plan
