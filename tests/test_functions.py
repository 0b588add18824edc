import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import amounts, dates, text, variants
from tillhouse.transforms.orders import DISCOUNTS

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
VALUE = "value"


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply_to_values(column_fn, data_type, values):
        df = create_df(spark, f"{VALUE} {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col(VALUE))).collect()]

    return apply_to_values


def test_round_cents_uses_exact_binary_value(evaluate):
    cases = {2.675: 2.67, 0.125: 0.12, 0.375: 0.38, -2.675: -2.67, None: None}
    assert evaluate(amounts.round_cents, "double", cases) == list(cases.values())


def test_round_cents_matches_python_for_half_cents(evaluate):
    values = [
        (start + step) / 1000
        for start in (-10_005, 10**9 + 5, 10**15 + 5)
        for step in range(0, 20_000, 10)
    ]
    assert evaluate(amounts.round_cents, "double", values) == [
        round(value, 2) for value in values
    ]


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.floats(-1e15, 1e15),
        min_size=200,
    )
)
def test_round_cents_matches_python_for_finite_doubles(evaluate, values):
    assert evaluate(amounts.round_cents, "double", values) == [
        round(value, 2) for value in values
    ]


def test_round_cents_normalizes_negative_zero(evaluate):
    assert math.copysign(1, evaluate(amounts.round_cents, "double", [-0.001])[0]) == 1


def test_discount_amount_matches_float_arithmetic(spark):
    rng = random.Random(0)
    cases = [
        (Decimal(rng.randrange(-1000, 10**6)) / 100, rng.choice(DISCOUNTS))
        for _ in range(20_000)
    ]
    discount = amounts.discount_amount(F.col("price"), F.col("pct"))
    actual = (
        create_df(spark, "price decimal(10,2), pct int", cases)
        .select(discount)
        .collect()
    )
    assert [row[0] for row in actual] == [
        Decimal(f"{float(price) * pct / 100:.2f}") for price, pct in cases
    ]


def test_money_sum_is_exact_for_large_amounts(evaluate):
    rng = random.Random(0)
    values = [Decimal(rng.randrange(10**12)) / 100 for _ in range(50_000)]
    assert evaluate(
        lambda _: amounts.money_sum(VALUE), "decimal(12,2)", [*values, None]
    ) == [sum(values)]


def test_exact_mean_avoids_double_rounding(evaluate):
    means = evaluate(
        lambda total: amounts.exact_mean(total, F.lit(20_001), 2),
        "decimal(22,2)",
        [Decimal(100)],
    )
    assert means == [Decimal("0.00")]


def test_decimal_text_accepts_only_plain_ascii_decimals(evaluate):
    cases = {
        " 12.5 ": "12.5",
        "+.5": "+.5",
        "7.": "7.",
        ".": None,
        "1e3": None,
        "4,5": None,
        "٣": None,
        "1\n": None,
    }
    assert evaluate(amounts.decimal_text, "string", cases) == list(cases.values())


@few_examples
@given(st.lists(st.text("aZéÉßǆªЖж霧🌿3 '-_/\t"), min_size=100))
def test_title_case_matches_python(evaluate, values):
    assert evaluate(text.title_case, "string", values) == [
        value.title() for value in values
    ]


@few_examples
@given(
    st.lists(st.text("aZÑİ@. \t\n\x1c\x85\xa0\u2003\u200b\u3000\ufeff"), min_size=100)
)
def test_normalize_email_matches_python(evaluate, values):
    assert evaluate(text.normalize_email, "string", values) == [
        value.lower().strip() for value in values
    ]


def test_truncate_counts_code_points(evaluate):
    assert evaluate(lambda value: text.truncate(value, 2), "string", ["🌿🌿🌿"]) == [
        "🌿🌿"
    ]


def test_full_name_is_null_when_last_name_is_null(evaluate):
    assert evaluate(
        lambda value: text.full_name(F.lit("sam"), value), "string", ["", None]
    ) == ["sam ", None]


def test_date_keys_and_period_labels(evaluate):
    assert evaluate(dates.date_key, "date", [date(2024, 2, 9), None]) == [
        20240209,
        None,
    ]
    assert evaluate(
        lambda month: dates.period_label(F.lit(2021), month), "int", [3, None]
    ) == ["2021-03", "2021-"]


def test_iso_timestamps_are_converted_to_utc(evaluate):
    cases = {
        "2024-09-29T03:00:00Z": datetime(2024, 9, 29, 3),
        "2024-05-01T01:30:00.5+02:00": datetime(2024, 4, 30, 23, 30, 0, 500_000),
        "2024-05-01T01:30-0130": datetime(2024, 5, 1, 3),
        "2024-05-01": datetime(2024, 5, 1),
        **dict.fromkeys(
            [
                "2024-02-30T00:00:00Z",
                "2024-05-01T01:30:00+99:00",
                "2024",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate(dates.utc_timestamp, "string", cases) == list(cases.values())


def test_json_array_size_accepts_only_well_formed_arrays(spark, evaluate):
    variants.allow_duplicate_keys(spark)
    # The malformed inputs are synthetic.
    trailing_content = ["[1] x", "[1]]", "[1],[2]", "[1]}]", '[1],"b":[2]']
    malformed = [
        *trailing_content,
        "[1",
        "[1,]",
        "[NaN]",
        "['a']",
        "{}",
        "null",
        "",
        None,
    ]
    cases = {"[]": 0, ' [null, "a", {"k": 1, "k": 2}]\n': 3, **dict.fromkeys(malformed)}
    assert evaluate(variants.json_array_size, "string", cases) == list(cases.values())


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (variants.text_at, ["", None, "7", "7.5", " 7 ", "1e3", "1000.0", "true"]),
        (variants.integer_at, [None, None, 7, None, None, None, None, None]),
        (variants.number_at, [None, None, 7, 7.5, None, None, 1000, None]),
        (variants.loose_number_at, [None, None, 7, 7.5, 7, None, 1000, None]),
    ],
)
def test_variant_field_type_coercion(evaluate, read, expected):
    json_objects = [
        "{}",
        *(
            f'{{"k": {value}}}'
            for value in ("null", "7", "7.5", '" 7 "', '"1e3"', "1e3", "true")
        ),
    ]
    assert (
        evaluate(lambda value: read(F.parse_json(value), "k"), "string", json_objects)
        == expected
    )
