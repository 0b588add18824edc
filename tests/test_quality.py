from decimal import Decimal

from tests.support import assert_same_rows, create_df
from tillhouse.quality import audits, drift


def test_audit_flags_discount_rounded_half_up(spark):
    amounts = {
        "unit_price": "109.95",
        "discount_pct": "10",
        "discount_amt": "11.00",
        "net_price": "98.95",
    }
    order_line = {
        "order_line_id": 1,
        **{name: Decimal(amount) for name, amount in amounts.items()},
    }
    findings_df = audits.find_mispriced_amounts(
        create_df(spark, "fact_orders", [order_line])
    )
    assert_same_rows(
        findings_df, [(1, "discount_amt", Decimal("11.00"), Decimal("10.99"))]
    )


def test_profile_fields_handles_deep_nesting_and_preserves_key_case(spark):
    body = f'[{{"Id": 1, "id": [1, 2.5, "3"]}}, {"[" * 300}true{"]" * 300}]'
    response = {
        "response_id": 1,
        "endpoint": "/users",
        "page_no": 1,
        "status": 200,
        "body": body,
    }
    profile_df = drift.profile_fields(create_df(spark, "api_responses", [response] * 2))
    assert_same_rows(
        profile_df.filter("json_type NOT IN ('array', 'object')").drop("endpoint"),
        [
            ("$.Id", "number", 1, 1),
            ("$.id[]", "number", 2, 1),
            ("$.id[]", "string", 1, 1),
            ("$" + "[]" * 300, "boolean", 1, 1),
        ],
    )
