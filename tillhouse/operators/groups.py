"""Per-group selections and joins that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    Spark also applies a limit on `row_number` before the shuffle, so a skewed group sends only `n`
    rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {int(n)}")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_column` value."""
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"max_by(struct(*), {order_column}) AS latest"))
        .select("latest.*")
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary row, using null-safe equality on `keys`.

    Use this instead of a window aggregate, which holds a whole group in one task. Adaptive query execution
    splits a skewed key only if each side of the join has its own shuffle. A plain equality would
    reuse the shuffle that produced the summary; the null-safe comparison doesn't.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
