"""Strict load without quarantine: like a database constraint, one invalid row rejects the table's whole batch."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.constraints import conform
from tillhouse.plans.tables import (
    append_lines,
    load_calendar,
    load_dimension,
    screen_lines,
)
from tillhouse.schemas import DIM_DATE, DIM_PRODUCT, DIM_USER, FACT_ORDERS, TableSpec
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import StarSchema
from tillhouse.transforms.calendar import FIRST_DAY, LAST_DAY, calendar
from tillhouse.transforms.dimensions import screen_products, screen_users


def load_strictly(
    warehouse: Warehouse,
    raw_users: DataFrame,
    raw_products: DataFrame,
    lines: DataFrame,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
) -> DataFrame:
    """Validate all four inputs, then load dates, users, products and order lines, stopping at the first invalid one.

    Returns one row per table with its `incoming` and `offending` row counts, its `status` ('loaded',
    'rejected' or 'skipped') and its row count after the load. Order lines already have surrogate keys,
    so they are validated against the users and products that existed before this load.
    """
    existing = warehouse.star()
    dates = calendar(warehouse.spark, start, end)
    users = screen_users(raw_users)
    products = screen_products(raw_products)
    dims = StarSchema.of(
        dim_date=existing.dates.union(dates),
        dim_user=existing.users,
        dim_product=existing.products,
    )

    def count_line_violations() -> Row:
        with scratch_scope(warehouse.spark):
            return _count_violations(screen_lines(lines, dims), FACT_ORDERS)

    validation_counts = run_concurrently(
        warehouse.spark,
        {
            DIM_DATE.name: partial(
                _count_violations, conform(dates, DIM_DATE), DIM_DATE
            ),
            DIM_USER.name: partial(_count_violations, users, DIM_USER),
            DIM_PRODUCT.name: partial(_count_violations, products, DIM_PRODUCT),
            FACT_ORDERS.name: count_line_violations,
        },
    )
    loaders = {
        DIM_DATE: partial(load_calendar, warehouse, start, end),
        DIM_USER: partial(load_dimension, warehouse, DIM_USER, users),
        DIM_PRODUCT: partial(load_dimension, warehouse, DIM_PRODUCT, products),
        FACT_ORDERS: partial(append_lines, warehouse, lines),
    }
    results, aborted = [], False
    for spec, load in loaders.items():
        incoming_count, invalid_count = validation_counts[spec.name]
        status = "skipped" if aborted else "rejected" if invalid_count else "loaded"
        aborted = status != "loaded"
        if not aborted:
            load()
        results.append(
            warehouse.read(spec).selectExpr(
                f"'{spec.name}' AS table_name",
                f"{incoming_count}L AS incoming",
                f"{invalid_count}L AS offending",
                f"'{status}' AS status",
                "count(*) AS rows_after",
            )
        )
    return reduce(DataFrame.union, results)


def _count_violations(rows: DataFrame, spec: TableSpec) -> Row:
    """Return the total and invalid row counts. All rows with a duplicated natural key count as invalid."""
    if spec.natural_key is None:
        return rows.selectExpr("count(*)", "count(reason)").first()
    counts = rows.groupBy(spec.natural_key).agg(
        F.expr("count(*) AS records"), F.expr("count(reason) AS refused")
    )
    return counts.selectExpr(
        "coalesce(sum(records), 0)",
        "coalesce(sum(IF(records > 1, records, refused)), 0)",
    ).first()
