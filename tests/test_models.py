"""Evaluate each model on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, create_df
from tillhouse.models import (
    categories,
    demand,
    queries,
    recommendations,
    regions,
    repeat_purchase,
)
from tillhouse.sources.folder import read_star, read_table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_geo_clusters_are_compact_and_converged(spark, any_dir):
    customers = queries.customer_geo_clusters(spark, any_dir).toPandas()
    points = customers[["lat", "lng"]].to_numpy()
    centroids = customers[["centre_lat", "centre_lng"]].to_numpy()
    distances = np.linalg.norm(points - centroids, axis=1)
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    assert set(customers.cluster) <= set(range(8))
    assert np.allclose(distances, min_distances, atol=1e-6)
    assert (
        np.abs(
            customers.groupby("cluster")[["lat", "lng"]].transform("mean") - centroids
        )
        .to_numpy()
        .max()
        < 0.05
    )
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 4


def test_centroids_do_not_depend_on_partitioning(spark, data_root):
    customers_df = regions.get_geolocated_customers(
        read_table(spark, f"{data_root}/sf0.01", "dim_user")
    )
    assert regions.fit_region_centroids(customers_df) == regions.fit_region_centroids(
        customers_df.repartition(11)
    )


def test_single_location_yields_one_centroid(spark):
    assert regions.fit_region_centroids(
        create_df(spark, "lat double, lng double", [(1.5, 2.5)] * 3)
    ) == [(1.5, 2.5)]


def split_purchases_at_cutoff(data_dir):
    """Split each customer's purchased products into training and holdout sets, holding out the last 180 days."""
    lines = connect_duckdb(data_dir).sql(
        """
        SELECT user_key, product_key, order_date > max(order_date) OVER () - 180
        FROM (SELECT user_key, product_key, order_date FROM fact_orders) WHERE COLUMNS(*) IS NOT NULL"""
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_holdout in lines.fetchall():
        (holdout if is_holdout else train)[user].add(product)
    return train, holdout


def collect_recommendations(spark, data_dir):
    recs_by_user = defaultdict(list)
    for row in sorted(queries.customer_recommendations(spark, data_dir).collect()):
        recs_by_user[row.user_key].append(row)
    return recs_by_user


def test_recommendations_are_complete_ranked_lists_of_unpurchased_products(
    spark, any_dir
):
    train, _ = split_purchases_at_cutoff(any_dir)
    candidates = set().union(*train.values())
    recs_by_user = collect_recommendations(spark, any_dir)
    assert recs_by_user.keys() <= train.keys()
    for user, purchased in train.items():
        rows = recs_by_user[user]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates - purchased)) + 1)
        )
        assert len({row.product_key for row in rows} & (candidates - purchased)) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            filter(math.isfinite, (row.score for row in rows)), reverse=True
        )


def test_recommendations_outperform_popularity_baseline(spark, shop_dir):
    train, holdout = split_purchases_at_cutoff(shop_dir)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, rows in collect_recommendations(spark, shop_dir).items():
        hits += any(row.product_key in holdout[user] for row in rows)
        baseline_hits += not holdout[user].isdisjoint(
            islice((key for key in popular if key not in train[user]), 10)
        )
    assert hits > 1.1 * baseline_hits


def test_recommendations_ignore_data_after_cutoff(spark, data_root, tmp_path):
    facts_df = read_table(spark, f"{data_root}/sf0.001", "fact_orders").dropna(
        subset=["user_key", "product_key"]
    )
    cutoff = facts_df.selectExpr("max(order_date) - 180").first()[0]
    modified_df = facts_df.withColumn(
        "product_key", F.expr(f"IF(order_date > DATE'{cutoff}', 1, product_key)")
    )
    modified_df.write.parquet(f"{tmp_path}/fact_orders.parquet")
    assert_same_rows(
        *(
            queries.customer_recommendations(spark, path)
            for path in (tmp_path, f"{data_root}/sf0.001")
        )
    )


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, shop_dir):
    scores = queries.repeat_purchase_scores(spark, shop_dir).toPandas()
    num_positives = scores.bought_again.sum()
    rank_sum = scores.probability.rank()[scores.bought_again].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / num_positives / (
        len(scores) - num_positives
    ) >= 0.8
    assert scores.probability.mean() == pytest.approx(
        scores.bought_again.mean(), abs=0.1
    )
    expected = connect_duckdb(shop_dir).sql("""
        SELECT user_key, min(age) FILTER (age >= 0) AS recency, min(age) < 0
        FROM (SELECT user_key, max(order_date) OVER () - 180 - order_date AS age
              FROM fact_orders WHERE user_key IS NOT NULL)
        GROUP BY ALL HAVING recency IS NOT NULL""")
    assert_same_rows(
        scores.drop(columns="probability").itertuples(index=False), expected.fetchall()
    )


def test_repeat_purchase_scores_ignore_data_after_cutoff(spark, data_root):
    facts_df = read_table(spark, f"{data_root}/sf0.001", "fact_orders")
    cutoff = date(2022, 6, 1)
    full_scores, truncated_scores = (
        dict(
            repeat_purchase.score_repeat_purchases(df, cutoff)
            .select("user_key", "probability")
            .collect()
        )
        for df in (facts_df, facts_df.where(f"order_date <= '{cutoff}'"))
    )
    assert full_scores == pytest.approx(truncated_scores, abs=1e-9)


def test_forecast_outperforms_trailing_mean_baseline(spark, shop_dir):
    daily_orders = connect_duckdb(shop_dir).sql("""
        SELECT category, order_date, count(DISTINCT order_id) FROM fact_orders JOIN dim_product USING (product_key)
        WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""")
    orders = Counter(
        {(category, day): count for category, day, count in daily_orders.fetchall()}
    )
    cutoff = max(day for _, day in orders) - timedelta(28)
    train_categories = {category for category, day in orders if day <= cutoff}
    baseline = {
        name: sum(orders[name, cutoff - timedelta(lag)] for lag in range(28)) / 28
        for name in train_categories
    }

    rows = queries.category_demand_forecast(spark, shop_dir).collect()
    forecast_keys = [
        (name, cutoff + timedelta(step))
        for name in train_categories
        for step in range(1, 29)
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, orders[key]) for key in forecast_keys]
    )
    assert all(0 <= row.forecast_orders < math.inf for row in rows)
    total_abs_error = sum(abs(row.forecast_orders - row.actual_orders) for row in rows)
    assert total_abs_error < 0.9 * sum(
        abs(baseline[row.category] - row.actual_orders) for row in rows
    )


def test_forecast_ignores_data_after_cutoff(spark, odd_dir):
    daily_df = demand.count_daily_category_orders(read_star(spark, odd_dir))
    cutoff = date(2022, 10, 1)
    full_forecast, truncated_forecast = (
        {row[:2]: row.forecast_orders for row in demand.forecast(df, cutoff).collect()}
        for df in (daily_df, daily_df.where(f"day <= '{cutoff}'"))
    )
    assert full_forecast == pytest.approx(truncated_forecast, abs=1e-9)


@pytest.mark.parametrize("history", [[5], [4, 6], [5] * 30])
def test_forecast_stays_near_mean_for_short_history(spark, history):
    cutoff = date(2023, 3, 1)
    daily_orders = [
        ("mugs", cutoff - timedelta(lag), orders) for lag, orders in enumerate(history)
    ]
    rows = demand.forecast(
        create_df(spark, "category string, day date, orders bigint", daily_orders),
        cutoff,
    ).collect()
    assert [row.forecast_orders for row in rows] == pytest.approx([5] * 28, abs=1)


def test_category_suggestions_meet_accuracy_threshold(spark, shop_dir):
    rows = [
        row
        for row in queries.product_category_suggestions(spark, shop_dir).collect()
        if row.listed_category
    ]
    matches = [
        row.listed_category.strip().lower() == row.suggested_category.strip().lower()
        for row in rows
    ]
    assert np.mean(matches) >= (0.75 if shop_dir.endswith("sf0.1") else 0.5)


def test_products_without_known_tokens_fall_back_to_most_frequent_category(spark):
    schema = "product_id bigint, title string, description string, category string"
    train = [
        (1, "Green Tea", None, "Tea"),
        (2, "tea", "", "Tea"),
        (3, None, "a saw", "Tools"),
        (4, "saw", "saw", ""),
    ]
    products_df = create_df(
        spark,
        schema,
        [(5, "SAW", None, "Tea"), (6, None, None, "Tools"), (7, "kite", "", None)],
    )
    for catalogue, expected in (
        (train, ["Tools", "Tea", "Tea"]),
        (train[3:], [None] * 3),
    ):
        df = categories.suggest_categories(
            products_df, create_df(spark, schema, catalogue)
        ).orderBy("product_id")
        assert [row.suggested_category for row in df.collect()] == expected


def test_als_block_count_does_not_scale_with_partition_count(spark, monkeypatch):
    block_counts = []
    original_fit = recommendations.ALS.fit

    def fit_spy(self, ratings_df):
        block_counts.extend([self.getNumUserBlocks(), self.getNumItemBlocks()])
        return original_fit(self, ratings_df)

    monkeypatch.setattr(recommendations.ALS, "fit", fit_spy)
    monkeypatch.setattr(recommendations, "partitions_for", lambda *_: 12)
    recommendations.recommend(
        spark.range(60).selectExpr("id % 20 AS user_key", "id % 7 AS product_key")
    )
    assert block_counts == [4, 4]
    assert [
        recommendations.choose_num_factor_blocks(10**power, 200) for power in (7, 8, 9)
    ] == [4, 4, 32]


def test_recommendations_match_top_unpurchased_products_in_segment(spark, monkeypatch):
    purchased = {
        user: {product for product in range(7) if user >> product & 1}
        for user in [*range(1, 100), 127]
    }
    customers = [(user, 0, len(products)) for user, products in purchased.items()]
    single_segment_df = create_df(
        spark, "user_key bigint, segment int, bought bigint", customers
    )
    monkeypatch.setattr(recommendations, "taste_segments", lambda *_: single_segment_df)
    purchases = [
        (user, product) for user, products in purchased.items() for product in products
    ]
    buyer_counts = Counter(product for _, product in purchases)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected = [
        (user, rank, product)
        for user, products in purchased.items()
        for rank, product in enumerate(
            [key for key in ranking if key not in products][:2], start=1
        )
    ]
    recs_df = recommendations.recommend(
        create_df(spark, "user_key bigint, product_key bigint", purchases), count=2
    )
    assert_same_rows(recs_df.drop("score"), expected)
