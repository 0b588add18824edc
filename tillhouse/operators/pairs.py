"""Salted many-to-many joins that pair the rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.session import get_shuffle_partitions

BLOCK_ROWS = 256


def join_skewed_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Join on `keys`, spreading a large group's pairs across tasks. Both sides must include the group's `size`.

    Adaptive query execution can't do this: it detects skew from input size, and here only the output is large.
    Each group is split into blocks of about `block_rows`, and each pair of blocks gets its own shuffle key.
    """
    join_keys = [*keys, "_left_block", "_right_block"]

    def add_salt(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        num_blocks = f"ceil(size / {block_rows})"
        salt_exprs = (
            f"pmod(xxhash64(*), {num_blocks}) AS {salt_column}",
            f"explode(sequence(0L, {num_blocks} - 1)) AS {replica_column}",
        )
        return (
            df.selectExpr("*", *salt_exprs)
            .drop("size")
            .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        )

    joined = add_salt(left, "_left_block", "_right_block").join(
        add_salt(right, "_right_block", "_left_block"), join_keys
    )
    return joined.drop("_left_block", "_right_block")
