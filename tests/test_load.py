"""Test warehouse loads for a hand-built sample store. The customer data is synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tillhouse.plans import queries
from tillhouse.schemas import TABLES
from tillhouse.sources.folder import read_star, read_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.transforms import orders
from tillhouse.transforms.orders import OrderHistory

NINE_DAY_HISTORY = OrderHistory(date(2023, 1, 1), date(2023, 1, 9), cycles=1)
USERS = [
    {
        "id": 7,
        "email": " Ada@Example.COM\t",
        "phone": "555-0100",
        "name": {"firstname": "ada", "lastname": "park"},
        "address": {
            "city": "lyon",
            "street": "rue a",
            "geolocation": {"lat": "45.7640", "long": "4.8357"},
        },
    },
    {"id": 3},
    {
        "id": 9,
        "username": None,
        "name": {"firstname": "sam"},
        "address": {"geolocation": {"lat": "95", "long": ""}},
    },
    {"username": "nobody"},
]
PRODUCTS = [
    {
        "id": 20,
        "title": "Pack",
        "price": 109.95,
        "category": "men's clothing",
        "rating": {"rate": 4.2, "count": 85},
    },
    {"id": 10, "title": "Stand", "price": 2.5, "category": "4k tv-stand"},
    {"id": 30},
    {"id": 20, "price": 1e8},
]
CARTS = [
    (7, [(20, 2), (10, None)]),
    (99, [(20, 1)]),
    (3, [(77, 1)]),
    (9, [(10, 4), (10, 40_000), (30, 0)]),
]


def unused_folders(warehouse: Warehouse) -> list[str]:
    return [
        folder for spec in TABLES for folder in warehouse.table(spec).unused_folders()
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_daily_totals_match_aggregated_order_lines(spark, odd_dir):
    star = read_star(spark, odd_dir)
    history = OrderHistory(cycles=7)
    carts_df = orders.number_carts(read_table(spark, odd_dir, "raw_carts"), star.users)
    expected_df = spark.sql(
        """SELECT order_date, count(*), count(DISTINCT order_id), min(order_id), max(order_id), sum(quantity),
                  sum(unit_price * quantity)
           FROM {lines} GROUP BY order_date""",
        lines=orders.build_order_lines(carts_df, star.products, history),
    )
    assert_same_rows(
        orders.compute_daily_order_totals(carts_df, star.products, history), expected_df
    )
