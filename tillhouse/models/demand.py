"""Forecasts of daily orders per category.

A single category is too noisy to estimate its own seasonality. One Poisson regression therefore fits a shop-wide
baseline (trend, day of week and week of year), which is scaled by each category's recent demand level.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.summary import summarize
from tillhouse.scratch import materialize
from tillhouse.star import StarSchema

HORIZON_DAYS = 28
_LEVEL_HALF_LIFE_DAYS = 60
# Regularization that shrinks effects seen on only a few days towards zero, with the weight of about this many orders.
_SHRINKAGE_ORDERS = 1000


def count_daily_category_orders(star: StarSchema) -> DataFrame:
    """Count distinct `orders` per category for each `day` that has order lines."""
    lines = star.with_product(star.facts, "category").filter(
        "order_date IS NOT NULL AND category IS NOT NULL"
    )
    orders = summarize(
        lines, ["category", "order_date"], distinct={"orders": "order_id"}
    )
    return materialize(orders.withColumnRenamed("order_date", "day"), "daily_orders")


def forecast(
    daily_orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Train on the days up to `cutoff`, and return forecast and actual orders per category for the days after it."""
    train_df = daily_orders.filter(f"day <= DATE'{cutoff}'")
    baseline = _estimate_shop_baseline(train_df, cutoff, horizon_days)
    decay_weight = f"pow(0.5D, datediff(DATE'{cutoff}', day) / {_LEVEL_HALF_LIFE_DAYS})"
    weighted_baseline = (
        baseline.filter(f"day <= DATE'{cutoff}'")
        .selectExpr(f"sum(rhythm * {decay_weight})")
        .scalar()
    )
    return (
        train_df.groupBy("category")
        .agg(F.expr(f"sum(orders * {decay_weight}) AS recent"))
        .select("category", F.try_divide("recent", weighted_baseline).alias("level"))
        .selectExpr(
            "*",
            f"explode(sequence(DATE'{cutoff}' + 1, DATE'{cutoff}' + {horizon_days})) AS day",
        )
        .join(baseline, "day")
        .join(daily_orders, ["category", "day"], "left")
        .selectExpr(
            "category",
            "day AS forecast_date",
            "coalesce(orders, 0) AS actual_orders",
            "coalesce(level * rhythm, 0) AS forecast_orders",
        )
    )


def _estimate_shop_baseline(
    train_df: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Estimate shop-wide orders, as `rhythm`, for each day with sales and each day in the forecast horizon."""
    day_offsets = train_df.sparkSession.range(1, horizon_days + 1, numPartitions=1)
    days = (
        train_df.groupBy("day")
        .agg(F.expr("double(sum(orders)) AS label"))
        .unionByName(
            day_offsets.selectExpr(f"DATE'{cutoff}' + int(id) AS day"),
            allowMissingColumns=True,
        )
    )
    features = F.expr(f"""concat(
        array(datediff(day, DATE'{cutoff}') / 365),
        transform(sequence(0, 6), n -> double(weekday(day) = n)),
        transform(sequence(0, 51), n -> double(least((dayofyear(day) - 1) DIV 7, 51) = n))
    )""")
    days = materialize(days.withColumn("features", array_to_vector(features)), "days")
    history = days.filter("label IS NOT NULL")
    num_days, has_variance = history.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    if not has_variance:
        return days.selectExpr("day", "1D AS rhythm")
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=_SHRINKAGE_ORDERS / num_days / 100, tol=1e-3
    )
    return (
        regression.fit(history)
        .transform(days)
        .selectExpr("day", "prediction AS rhythm")
    )
