"""Dry runs of the write jobs against a data folder.

Each job runs on a scratch warehouse, either empty or copied from the folder, and returns what it
wrote, with amounts cast to doubles. The data folder itself is never modified.
"""

from contextlib import AbstractContextManager, nullcontext, suppress
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.amounts import cast_decimals_to_doubles, money_sum
from tillhouse.operators.merge import get_max_key
from tillhouse.operators.summary import summarize
from tillhouse.plans import monthly_summary
from tillhouse.plans.strict import load_strictly
from tillhouse.reports.queries import QUARTERLY_CITY_SALES
from tillhouse.schemas import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_USER,
    DIMENSIONS,
    FACT_ORDERS,
    TABLES,
)
from tillhouse.scratch import materialize, scratch_path
from tillhouse.sources.api import RecordedApi
from tillhouse.sources.folder import read_star, read_table
from tillhouse.sources.table import WriteId
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.carts import CartFacts
from tillhouse.transforms.dimensions import screen_products, screen_users
from tillhouse.transforms.orders import OrderHistory

_ONE_CYCLE = OrderHistory(cycles=1)


class _LoadInterrupted(Exception):
    """Raised to deliberately interrupt a load."""


def warehouse_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feeds and staged order lines without quarantine, and return each table's load status."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("raw_users", "raw_products", "fact_orders_staging")
    )
    return load_strictly(_create_scratch_warehouse(spark, data_dir), *inputs)


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly summary of the fact table, merge in the staged order lines, and return the result."""
    facts = read_table(spark, data_dir, "fact_orders")
    summary_table = monthly_summary.get_summary_table(
        spark, scratch_path(spark, "monthly_summary")
    )
    monthly_summary.store_summary(summary_table, facts)
    monthly_summary.refresh_summary(
        summary_table, facts, read_table(spark, data_dir, "fact_orders_staging")
    )
    return cast_decimals_to_doubles(summary_table.read())


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(spark).create(copy_of=data_dir)


def _row_count(df: DataFrame) -> Column:
    return df.selectExpr("count(*)").scalar()
