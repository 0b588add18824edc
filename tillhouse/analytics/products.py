"""Product analytics: discount cost, revenue rankings, rating correlation, price elasticity and return rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum
from tillhouse.operators.groups import join_group_summary, get_top_n_per_group
from tillhouse.operators.ordering import with_running_values
from tillhouse.reports.totals import aggregate_by_product
from tillhouse.scratch import materialize
from tillhouse.star import StarSchema


def discount_cost(star: StarSchema) -> DataFrame:
    """Compare the quantity-weighted discount cost with the reported discount per category and discount level."""
    per_product = (
        star.facts.filter(
            "quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amt IS NOT NULL"
        )
        .groupBy("product_key", "discount_pct")
        .agg(
            money_sum("unit_price", times="quantity").alias("gross_amount"),
            money_sum("discount_amt", times="quantity").alias("discount_cost"),
            money_sum("discount_amt").alias("reported_discount"),
        )
    )
    return (
        star.with_product(per_product, "category")
        .groupBy("category", "discount_pct")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("gross_amount", "discount_cost", "reported_discount")
            )
        )
        .selectExpr("*", "discount_cost - reported_discount AS understated_by")
    )


def rank_products_by_category(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue per category and year, breaking ties by lower product id."""
    yearly_revenue = (
        star.with_date(star.facts.filter("revenue IS NOT NULL"), "year")
        .groupBy("product_key", "year")
        .agg(money_sum("revenue").alias("revenue"))
    )
    products = star.with_product(yearly_revenue, "product_id", "title", "category")
    top_products = get_top_n_per_group(
        products, ["year", "category"], [F.desc("revenue"), "product_id"], top_n
    )
    return top_products.select(
        "year", "category", "place", "product_id", "title", "revenue"
    )


def _aggregate_product_sales(star: StarSchema, *attributes: str) -> DataFrame:
    """Return `units` and `revenue` for every product, including unsold products."""
    return star.products.join(
        aggregate_by_product(star.facts), "product_key", "left"
    ).selectExpr(
        *attributes,
        "coalesce(units_sold, 0) AS units",
        "coalesce(revenue, 0) AS revenue",
    )


def assign_abc_classes(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative revenue share: 'A' until `a_percent` is reached, 'B' until `b_percent`, then 'C'.

    Products without positive revenue are classified as 'none'.
    """
    ranked = with_running_values(
        _aggregate_product_sales(star, "product_id").selectExpr(
            "product_id", "revenue", "-revenue AS falling"
        ),
        partition_by=[],
        order_by=["falling", "product_id"],
        totals={"place": "1", "covered": "greatest(revenue, 0)"},
    )
    return ranked.withColumn("total", ranked.agg(F.max("covered")).scalar()).selectExpr(
        "product_id",
        "revenue",
        "IF(revenue > 0, place, NULL) AS place",
        "IF(revenue > 0, double(covered) / total, NULL) AS cumulative_share",
        f"""CASE WHEN revenue <= 0 THEN 'none'
                 WHEN (covered - revenue) * 100 < total * {a_percent} THEN 'A'
                 WHEN (covered - revenue) * 100 < total * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def compute_rating_correlation(star: StarSchema) -> DataFrame:
    """Compute the Pearson correlation of rating with units and revenue per category; null if a variable is constant."""

    def correlate_with_rating(measure: str) -> Column:
        return F.expr(f"""
            IF(min(rating) < max(rating) AND min({measure}) < max({measure}),
               try_divide(covar_pop(rating, {measure}), stddev_pop(rating) * stddev_pop({measure})),
               NULL) AS {measure}_correlation""")

    return (
        _aggregate_product_sales(star, "category", "rating")
        .filter("rating IS NOT NULL")
        .groupBy("category")
        .agg(
            F.expr("count(*) AS products"),
            correlate_with_rating("units"),
            correlate_with_rating("revenue"),
        )
    )


def compute_price_elasticity(star: StarSchema) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(net price) per category; null if the price is constant.

    Order lines are aggregated to per-product moments before the join. Category variance and covariance are sums of
    within-product and between-product terms, which avoids the catastrophic cancellation of raw sums of squares.
    """
    moments = (
        star.facts.filter("quantity > 0 AND net_price > 0")
        .selectExpr("product_key", "ln(net_price) AS x", "ln(quantity) AS y")
        .groupBy("product_key")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(x) AS lowest"),
            F.expr("max(x) AS highest"),
            F.expr("avg(x) AS mean_x"),
            F.expr("avg(y) AS mean_y"),
            F.expr("var_pop(x) AS var_x"),
            F.expr("covar_pop(x, y) AS cov_xy"),
        )
    )
    products = materialize(star.with_product(moments, "category"), "moments")
    category_means = products.groupBy("category").agg(
        F.expr("sum(n * mean_x) / sum(n) AS centre_x"),
        F.expr("sum(n * mean_y) / sum(n) AS centre_y"),
    )
    slope_expr = """try_divide(sum(n * (cov_xy + (mean_x - centre_x) * (mean_y - centre_y))),
                          sum(n * (var_x + (mean_x - centre_x) * (mean_x - centre_x))))"""
    return (
        join_group_summary(products, category_means, ["category"])
        .groupBy("category")
        .agg(
            F.expr("sum(n) AS lines"),
            F.expr(f"IF(min(lowest) < max(highest), {slope_expr}, NULL) AS elasticity"),
            F.expr("min(centre_x) AS centre_x"),
            F.expr("min(centre_y) AS centre_y"),
        )
        .selectExpr(
            "category",
            "lines",
            "elasticity",
            "centre_y - elasticity * centre_x AS intercept",
        )
    )


def compute_return_rates(star: StarSchema) -> DataFrame:
    """Compute returned units (negative quantities) per unit bought for each sold product and its category."""
    per_product = star.facts.groupBy("product_key").agg(
        F.expr("sum(greatest(quantity, 0)) AS units_bought"),
        F.expr("-sum(least(quantity, 0)) AS units_returned"),
    )
    products = star.with_product(per_product, "product_id", "category")
    category_rates = products.groupBy("category").agg(
        F.expr("try_divide(sum(units_returned), sum(units_bought)) AS category_rate")
    )
    return join_group_summary(products, category_rates, ["category"]).selectExpr(
        "product_id",
        "category",
        "units_bought",
        "units_returned",
        "try_divide(units_returned, units_bought) AS return_rate",
        "category_rate",
    )
