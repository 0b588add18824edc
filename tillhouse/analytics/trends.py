"""Sales trends over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import money_sum
from tillhouse.operators.summary import summarize
from tillhouse.reports.totals import aggregate_lines
from tillhouse.star import StarSchema


def compute_year_over_year(star: StarSchema) -> DataFrame:
    """Return monthly revenue per category with a year-over-year comparison and a year-to-date total."""
    product_revenue_df = (
        star.with_date(star.facts, "year", "month")
        .filter("year IS NOT NULL AND month IS NOT NULL")
        .groupBy("product_key", "year", "month")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return (
        star.with_product(product_revenue_df, "category")
        .groupBy("category", "year", "month")
        .agg(F.expr("coalesce(sum(revenue), 0) AS revenue"))
        .selectExpr(
            "*",
            """max(revenue) OVER (PARTITION BY category, month ORDER BY int(year)
                                  RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS prior_revenue""",
        )
        .selectExpr(
            "*",
            "IF(prior_revenue > 0, double(revenue) / prior_revenue, NULL) AS revenue_ratio",
            "sum(revenue) OVER (PARTITION BY category, year ORDER BY month) AS ytd_revenue",
        )
    )


def compute_daily_trend(star: StarSchema) -> DataFrame:
    """Return daily revenue with 7- and 28-day moving averages and a running total, including days without sales.

    The windows run over one row per day, so their size depends on the date dimension, not the fact table.
    """
    sales_df = aggregate_lines(star.facts, "date_key")
    daily_df = star.dates.join(sales_df, "date_key", "left").selectExpr(
        "full_date", "coalesce(orders, 0) AS orders", "coalesce(revenue, 0) AS revenue"
    )

    def moving_avg_sql(num_days: int) -> str:
        window = f"(ORDER BY unix_date(full_date) RANGE {num_days - 1} PRECEDING)"
        return f"double(sum(revenue) OVER {window}) / count(*) OVER {window} AS avg_{num_days}d"

    return daily_df.selectExpr(
        "*",
        moving_avg_sql(7),
        moving_avg_sql(28),
        "sum(revenue) OVER (ORDER BY unix_date(full_date)) AS running_revenue",
    )


def rollup(star: StarSchema) -> DataFrame:
    """Roll up sales into a grand total (`level` 0) and totals by year (1), quarter (2) and quarter and category (3).

    Distinct order and customer counts are recomputed at each level because they are not additive.
    """
    return summarize(
        star.with_product(star.with_date(star.facts, "year", "quarter"), "category"),
        ["year", "quarter", "category"],
        distinct={"orders": "order_id", "customers": "user_key"},
        totals={"units": F.sum("quantity"), "revenue": money_sum("revenue")},
        subtotals=True,
    )


def compute_revenue_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's year-over-year revenue change into three additive effects.

    For products sold in both years, `volume_effect` is the change in units at the prior year's average price,
    and `price_effect` is the remainder. `range_effect` covers products sold in only one of the two years,
    including launched or discontinued categories. Every year after the first is reported, with `is_partial`
    set if the sales data doesn't fully span both that year and the prior one. Returns are excluded.
    """
    lines_df = star.facts.filter(
        "quantity > 0 AND revenue IS NOT NULL AND order_date IS NOT NULL"
    )
    date_bounds = lines_df.agg(F.min("order_date"), F.max("order_date")).first()
    min_date, max_date = (F.lit(day).cast("date") for day in date_bounds)
    is_partial = (min_date > F.expr("make_date(year - 1, 1, 1)")) | (
        max_date < F.expr("make_date(year, 12, 31)")
    )
    yearly_sales_df = lines_df.groupBy(
        "product_key", F.expr("year(order_date) AS sold_in")
    ).agg(F.expr("sum(quantity) AS units"), money_sum("revenue").alias("revenue"))
    # Explode each year's sales into two rows: one for that year and one as the next year's baseline.
    product_yoy_df = (
        yearly_sales_df.selectExpr("*", "explode(array(sold_in, sold_in + 1)) AS year")
        .groupBy("product_key", "year")
        .agg(
            F.expr("sum(IF(year = sold_in, revenue, 0)) AS now"),
            F.expr("sum(IF(year = sold_in, 0, revenue)) AS prior"),
            F.expr(
                "max(IF(year = sold_in, units, NULL)) / max(IF(year = sold_in, NULL, units)) AS growth"
            ),
        )
    )
    return (
        star.with_product(product_yoy_df, "category")
        .groupBy("category", "year")
        .agg(
            F.expr("sum(prior) AS prior_revenue"),
            F.expr("sum(now) AS revenue"),
            F.expr("sum(prior * (growth - 1)) AS volume_effect"),
            F.expr("sum(now - prior * growth) AS price_effect"),
            F.expr("sum(IF(growth IS NULL, now - prior, 0)) AS range_effect"),
        )
        .filter(F.col("year").between(F.year(min_date) + 1, F.year(max_date)))
        .fillna(0, ["volume_effect", "price_effect"])
        .withColumn("is_partial", is_partial)
    )
