"""Exact rounding and averaging of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# ASCII digits with an optional sign, decimal point and surrounding spaces.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++(\.[0-9]*)?|\.[0-9]+) *\z"

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding to cents is a no-op.
_CENT_PRECISION_LIMIT = 2.0**46


def _to_whole_cents(amount: Column) -> Column:
    scaled = amount * 100
    # The floating-point product can round to exactly .5 when the true value is slightly above or below it.
    # Using 100 = 128 - 32 + 4 makes every step below exact, which recovers the rounding error.
    rounding_error = amount * 128 - scaled - amount * 32 + amount * 4
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return F.rint(
        F.when(is_tie, scaled + F.signum(rounding_error) / 2).otherwise(scaled)
    )


def round_cents(amount: Column) -> Column:
    """Round a double to cents by its exact binary value, ties to even, like Python's `round(x, 2)`.

    For example, 2.675 rounds to 2.67 and 0.125 to 0.12. Spark's `round` and `bround` use the decimal
    representation instead, which is off by a cent for about one in forty price and discount combinations.
    """
    without_negative_zero = _to_whole_cents(amount) / 100 + 0.0
    return F.when(
        F.abs(amount) < _CENT_PRECISION_LIMIT, without_negative_zero
    ).otherwise(amount)


def discount_amount(price: Column, percent: Column) -> Column:
    """Return the per-unit discount as a decimal: price * percent / 100 in doubles, rounded like `round_cents`."""
    cents = _to_whole_cents(price.cast("double") * percent.cast("double") / 100)
    return (cents.cast("bigint") * F.lit(Decimal("0.01"))).cast("decimal(12,2)")


def money_sum(column: str, times: str = "1") -> Column:
    """Return the exact sum of an amount column that fits decimal(12,2), optionally multiplied by a count.

    Spark's decimal sum re-encodes its aggregation buffer for every row. Summing integer cents in a bigint
    is twice as fast and supports totals of up to 9e16.
    """
    return F.expr(f"sum(bigint(rint(double({column}) * 100)) * {times}) * 0.01")


def exact_mean(total: Column | str, count: Column | str, scale: int) -> Column:
    """Return `total / count` rounded once to `scale` decimal places, ties away from zero, or null if `count` is 0.

    `total` must have at most two decimal places. Spark rounds every decimal quotient, so rounding an `avg`
    or a division would round twice. This uses integer division instead.
    """
    total, count = (
        F.col(value) if isinstance(value, str) else value for value in (total, count)
    )
    scaled_total = total.cast("decimal(27,2)") * 10**scale
    quotient = F.call_function(
        "div", 2 * F.abs(scaled_total) + count, 2 * F.nullif(count, F.lit(0))
    )
    return quotient * F.signum(total).cast("bigint") * F.lit(Decimal(1).scaleb(-scale))


def decimal_text(text: Column) -> Column:
    """Return the trimmed string if it is a plain decimal number, otherwise null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), F.trim(text))


def cast_decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast a final result's decimals to doubles for tools with no decimal type. Stored tables keep their decimals."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS double) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
