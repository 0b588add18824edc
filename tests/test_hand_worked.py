"""Test audits and analytics queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, create_df, write_data_folder
from tillhouse.analytics.queries import product_return_rates, revenue_bridge
from tillhouse.quality.drift import profile_fields
from tillhouse.quality.queries import order_id_conflicts
from tillhouse.sources.extract import with_record_count
from tillhouse.sources.fetching import MAX_NESTING_DEPTH, parse_page_elements

PRODUCTS = [
    {
        "product_key": key,
        "product_id": key,
        "title": f"item {key}",
        "category": category,
    }
    for key, category in enumerate(["Steady", "Steady", "Ended", "Launched"])
]


def responses(spark, *bodies):
    rows = [
        dict(response_id=n, endpoint="/x", page_no=n, status=200, body=body)
        for n, body in enumerate(bodies)
    ]
    return create_df(spark, "api_responses", rows)


def test_revenue_bridge_includes_new_and_discontinued_categories(spark, tmp_path):
    sales = [
        (0, date(2021, 1, 1), 10, 100),
        (2, date(2021, 5, 1), 5, 500),
        (0, date(2022, 6, 1), 12, 180),
        (1, date(2022, 6, 1), 1, 30),
        (3, date(2022, 9, 1), 7, 700),
        (3, date(2023, 1, 14), 1, 90),
    ]
    lines = [
        dict(product_key=key, order_date=day, quantity=qty, revenue=Decimal(amt))
        for key, day, qty, amt in sales
    ]
    assert_same_rows(
        revenue_bridge(
            spark,
            write_data_folder(
                tmp_path, {"fact_orders": lines, "dim_product": PRODUCTS}
            ),
        ),
        [
            ("Steady", 2022, 100.0, 210.0, 20.0, 60.0, 30.0, False),
            ("Ended", 2022, 500.0, 0.0, 0.0, 0.0, -500.0, False),
            ("Launched", 2022, 0.0, 700.0, 0.0, 0.0, 700.0, False),
            ("Steady", 2023, 210.0, 0.0, 0.0, 0.0, -210.0, True),
            ("Launched", 2023, 700.0, 90.0, -600.0, -10.0, 0.0, True),
        ],
    )


def test_order_id_conflicts_flags_user_or_date_mismatch(spark, tmp_path):
    monday = date(2023, 1, 2)
    tuesday = date(2023, 1, 3)
    purchases = {
        1: [(7, monday), (8, None)],
        2: [(7, monday), (None, tuesday)],
        3: [(7, monday), (None, monday), (7, None)],
        None: [(7, monday), (8, tuesday)],
    }
    lines = [
        dict(order_id=key, user_key=user, order_date=day)
        for key in purchases
        for user, day in purchases[key]
    ]
    conflicts_df = order_id_conflicts(
        spark, write_data_folder(tmp_path, {"fact_orders": lines})
    )
    assert_same_rows(
        conflicts_df.drop("revenue"),
        [(1, 2, True, monday, monday), (2, 2, False, monday, tuesday)],
    )


def test_return_rates(spark, tmp_path):
    lines = [
        {"product_key": key, "quantity": units}
        for key, units in [(0, 8), (0, -2), (1, 12), (1, None)]
    ]
    rates_df = product_return_rates(
        spark,
        write_data_folder(tmp_path, {"fact_orders": lines, "dim_product": PRODUCTS}),
    )
    assert_same_rows(
        rates_df, [(0, "Steady", 8, 2, 0.25, 0.1), (1, "Steady", 12, 0, 0.0, 0.1)]
    )


@pytest.mark.parametrize(
    ("body", "records"),
    [
        ('[1],"elements":[2,3]', None),
        (r'[{"a\ud83d":1}]', 1),
        *(
            ("[" * depth + "]" * depth, 1 if depth <= MAX_NESTING_DEPTH else None)
            for depth in (998, 999, 1200)
        ),
    ],
    ids=[
        "trailing member",
        "half a surrogate pair",
        "deepest",
        "too deep",
        "far too deep",
    ],
)
def test_python_and_spark_parsers_agree_on_adversarial_json(spark, body, records):
    elements = parse_page_elements(200, body)
    assert (
        with_record_count(responses(spark, body)).first().records
        == (elements and len(elements))
        == records
    )


def test_profile_fields_handles_deeply_nested_json(spark):
    df = profile_fields(
        responses(
            spark,
            "[" * 15 + "null" + "]" * 15,
            r'[{"a\ud83d":1}]',
            '[1],"elements":[2]',
        )
    )
    nested_paths = [
        ("$" + "[]" * depth, "array" if depth < 14 else "null") for depth in range(15)
    ]
    assert_same_rows(
        df.select("path", "json_type"),
        [*nested_paths, ("$", "object"), ("$.a?", "number")],
    )
