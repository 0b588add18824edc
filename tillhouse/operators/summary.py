"""Grouped aggregates with exact, bitmap-based distinct counts of integer ids.

`count(DISTINCT id)` shuffles one row per id, each with a copy of all the group's other measures.
Here 64 consecutive ids share a row, as one 64-bit bitmap. Order ids and warehouse keys are dense,
so that shuffle shrinks up to 64-fold. Sparse ids are still counted exactly, at the usual cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    *,
    distinct: Mapping[str, str],
    totals: Mapping[str, Column] | None = None,
    lowest: Mapping[str, str] | None = None,
    highest: Mapping[str, str] | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Group by `keys` and aggregate. Each mapping is from an output column to its source column or aggregate.

    `distinct` counts the distinct non-null values of an integer column. `totals` are additive aggregates,
    such as sums and counts. `lowest` and `highest` give a column's minimum and maximum. `subtotals` adds
    rollup rows for every shorter prefix of `keys`, and a `level` column with each row's number of grouping keys.
    """
    measures = {
        **{name: (aggregate, "sum") for name, aggregate in (totals or {}).items()},
        **{name: (F.min(column), "min") for name, column in (lowest or {}).items()},
        **{name: (F.max(column), "max") for name, column in (highest or {}).items()},
    }
    bitmaps = (
        _explode_ids(df, list(distinct.values()))
        .groupBy(*keys, "_kind", F.expr("shiftright(_id, 6) AS _word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(_id & 63))) AS _bits"),
            *(aggregate.alias(name) for name, (aggregate, _) in measures.items()),
        )
    )
    if subtotals:
        grouping_sets = [
            [*keys[:level], "_kind", "_word"] for level in range(len(keys) + 1)
        ]
        bitmaps = bitmaps.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
            F.expr(f"{len(keys)} - bit_count(grouping_id()) AS level"),
            F.expr("bit_or(_bits) AS _bits"),
            *(
                F.expr(f"{merge_func}({name}) AS {name}")
                for name, (_, merge_func) in measures.items()
            ),
        )
        keys = ["level", *keys]
    return bitmaps.groupBy(*keys).agg(
        *(
            F.expr(
                f"coalesce(sum(IF(_kind = {index}, bit_count(_bits), 0)), 0) AS {name}"
            )
            for index, name in enumerate(distinct)
        ),
        *(
            F.expr(f"{merge_func}(IF(_kind = 0, {name}, NULL)) AS {name}")
            for name, (_, merge_func) in measures.items()
        ),
    )


def _explode_ids(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    if len(id_columns) == 1:
        return df.selectExpr("*", "0 AS _kind", f"bigint({id_columns[0]}) AS _id")
    return df.selectExpr(
        "*",
        f"posexplode(array({', '.join(id_columns)})::array<bigint>) AS (_kind, _id)",
    )
