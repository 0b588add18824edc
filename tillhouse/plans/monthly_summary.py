"""A monthly sales summary table with incremental refresh for late-arriving batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.summary import summarize
from tillhouse.sources.table import Table

_SCHEMA = "month_start date, lines bigint, orders bigint, units bigint, revenue decimal(38,2), refreshed boolean"


def get_summary_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, _SCHEMA, keys=["month_start"])


def store_summary(summary: Table, facts: DataFrame) -> None:
    """Aggregate all dated order lines by month and overwrite the summary table."""
    summary.write(
        _aggregate_by_month(_select_dated_lines(facts), refreshed=False), "overwrite"
    )


def refresh_summary(summary: Table, facts: DataFrame, batch: DataFrame) -> None:
    """Recompute and upsert only the months affected by `batch`, which must not be in `facts` yet.

    Distinct order counts aren't additive, so these months are recomputed from their order lines, which also makes
    the refresh idempotent. The batch's earliest month bounds the fact table scan.
    """
    late_lines = _select_dated_lines(batch)
    affected_months = late_lines.select("month_start").distinct()
    recent_facts = facts.filter(
        F.col("order_date") >= late_lines.agg(F.min("month_start")).scalar()
    )
    affected_lines = join_group_summary(
        _select_dated_lines(recent_facts), affected_months, ["month_start"], "left_semi"
    )
    summary.write(
        _aggregate_by_month(affected_lines.unionByName(late_lines), refreshed=True),
        "upsert",
    )


def _select_dated_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("order_date IS NOT NULL").selectExpr(
        "trunc(order_date, 'month') AS month_start",
        "order_id",
        "quantity",
        "revenue::decimal(38,2) AS revenue",
    )


def _aggregate_by_month(lines: DataFrame, refreshed: bool) -> DataFrame:
    totals = {
        "lines": F.count("*"),
        "units": F.sum("quantity"),
        "revenue": F.sum("revenue"),
    }
    monthly_totals = summarize(
        lines, ["month_start"], distinct={"orders": "order_id"}, totals=totals
    )
    return monthly_totals.fillna(0).withColumn("refreshed", F.lit(refreshed))
