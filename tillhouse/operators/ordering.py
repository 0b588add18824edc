"""Sequence numbers and running values over sorted rows, without a single-task sort.

A window processes each of its partitions in one task: all rows for a global order, and a third of them
for a hot key. These operators instead split the sorted rows into evenly sized ranges, compute within each range,
and then adjust each range by the preceding ones, which takes at most two summary rows per range.

The ranges are materialized to scratch storage before they are summarised. Range bounds come from a sample, so
only the materialized copy guarantees that rows and summaries stay consistent across task retries.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize
from tillhouse.session import partitions_for

EVERY_ROW = "true"

# Hash partitioning balances the ranges only if there are several per partition.
_RANGES_PER_PARTITION = 8
_REPEATED_BLOCK_ROWS = 512


class NumberedRows(NamedTuple):
    rows: DataFrame
    counts: dict[str, int]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    sequences: Mapping[str, str],
    dense_up_to: int | None = None,
) -> NumberedRows:
    """Add gapless sequence columns starting at 1, and return the rows with the length of each sequence.

    `sequences` maps each new column to a SQL predicate selecting the rows to number; other rows get null.
    An empty `order_by` numbers rows in their existing order, without a shuffle. If the first sort column is
    evenly distributed from 0 to a known `dense_up_to`, range bounds are computed without a sampling pass.
    """
    if dense_up_to is None:
        partitioned = df.repartitionByRange(*order_by) if order_by else df
        partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    else:
        width = (
            dense_up_to
            // (_RANGES_PER_PARTITION * partitions_for(df.sparkSession, dense_up_to))
            + 1
        )
        partitioned = df.withColumn(
            "_range", F.expr(f"int({order_by[0]} DIV {width})")
        ).repartition("_range")
        # Store each task's unnumbered rows contiguously, so that a filter for them skips the other Parquet pages.
        is_numbered = " OR ".join(f"({condition})" for condition in sequences.values())
        partitioned = partitioned.withColumn(
            "_range", F.expr(f"IF({is_numbered}, _range, {dense_up_to // width + 1})")
        )
    for name, condition in sequences.items():
        matching_first = F.expr(f"_range * 2 + IF({condition}, 0, 1)")
        partitioned = partitioned.sortWithinPartitions(matching_first, *order_by)
        partitioned = partitioned.withColumn(
            name, F.expr(f"IF({condition}, monotonically_increasing_id(), NULL)")
        )
    return _apply_range_offsets(materialize(partitioned, "numbered"), list(sequences))


def _apply_range_offsets(
    partitioned: DataFrame, sequences: Sequence[str]
) -> NumberedRows:
    """Offset the consecutive numbers within each range so that they form one gapless sequence across ranges."""
    range_aggs = [
        F.expr(f"struct(min({name}) AS first, count({name}) AS size) AS {name}")
        for name in sequences
    ]
    summaries = sorted(partitioned.groupBy("_range").agg(*range_aggs).collect())
    counts = dict.fromkeys(sequences, 0)
    offsets: dict[str, list[int]] = {f"_shift_{name}": [] for name in sequences}
    for summary in summaries:
        for name in sequences:
            first_id, size = summary[name]
            offsets[f"_shift_{name}"].append(counts[name] + 1 - (first_id or 0))
            counts[name] += size
    if len(summaries) == 1:
        sequence_exprs = {
            name: F.col(name) + offsets[f"_shift_{name}"][0] for name in sequences
        }
        return NumberedRows(
            partitioned.withColumns(sequence_exprs).drop("_range"), counts
        )
    columns = {"_range": [summary["_range"] for summary in summaries], **offsets}
    offset_table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    joined = partitioned.join(
        F.broadcast(partitioned.sparkSession.createDataFrame(offset_table)), "_range"
    )
    sequence_exprs = {name: F.expr(f"{name} + _shift_{name}") for name in sequences}
    return NumberedRows(joined.withColumns(sequence_exprs).drop(*columns), counts)


def number_repeats(
    df: DataFrame, sequence_column: str, num_cycles: int, skipped: DataFrame
) -> DataFrame:
    """Replicate rows once per zero-based `cycle`, continuing their gapless `sequence_column` across cycles.

    `skipped` lists the copies to omit, by `cycle` and original sequence number. Rows are shuffled once, in contiguous
    blocks, and replicated only after the last shuffle, so the copies are never sorted or stored.
    """
    block_size = _REPEATED_BLOCK_ROWS
    block_exprs = (
        f"({sequence_column} - 1) DIV {block_size} AS _block",
        f"int(({sequence_column} - 1) % {block_size}) AS _at",
    )
    indexed = df.selectExpr(*block_exprs, "*").drop(sequence_column)
    gaps = (
        skipped.selectExpr("cycle", *block_exprs)
        .groupBy("cycle", "_block")
        .agg(F.expr("collect_set(_at) AS _gaps"))
    )
    cycle_blocks = (
        indexed.groupBy("_block")
        .count()
        .selectExpr("*", f"explode(sequence(0, {num_cycles - 1})) AS cycle")
        .join(gaps, ["cycle", "_block"], "left")
        .selectExpr(
            "cycle",
            "_block",
            "_gaps",
            "count - coalesce(array_size(_gaps), 0) AS _kept",
        )
    )
    cycle_blocks = with_running_values(
        cycle_blocks, [], ["cycle", "_block"], totals={"_last": "_kept"}
    )
    num_partitions = partitions_for(df.sparkSession, cycle_blocks.count() * block_size)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*indexed.columns[1:]))).alias(
        "_rows"
    )
    blocks = (
        indexed.repartition(num_partitions, "_block").groupBy("_block").agg(sorted_rows)
    )
    retained_rows = (
        "transform(array_except(sequence(0, size(_rows) - 1), _gaps), at -> _rows[at])"
    )
    return (
        blocks.join(
            cycle_blocks.repartition(num_partitions, "_block").hint("merge"), "_block"
        )
        .selectExpr(
            "cycle",
            "_last - _kept + 1 AS _first",
            f"IF(_gaps IS NULL, _rows, {retained_rows}) AS _rows",
        )
        .selectExpr("cycle", "_first", "posexplode_outer(_rows) AS (_rank, _row)")
        .filter("_rank IS NOT NULL")
        .selectExpr("_row.*", "cycle", f"_first + _rank AS {sequence_column}")
        .drop("_at")
    )


def with_running_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running values per group, in ascending `order_by` with nulls first, for groups of any size.

    Both mappings are from a new column to a SQL expression. `totals` computes its cumulative sum, including the
    current row. `previous` gives its last non-null value before the current row. The order of rows that tie
    in `order_by` is nondeterministic.
    """
    totals, previous = totals or {}, previous or {}
    window = Window.partitionBy("_range", *partition_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    window_exprs = {
        **{
            name: F.sum(F.expr(expr)).over(cumulative_window)
            for name, expr in totals.items()
        },
        **{
            name: F.last(F.expr(expr), ignorenulls=True).over(preceding_window)
            for name, expr in previous.items()
        },
        "_ends_group": F.lead(F.lit(True)).over(window).isNull(),
    }
    partitioned = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    group_key = F.struct(*partition_by) if partition_by else F.lit(0)
    partitioned = materialize(
        partitioned.withColumns({**window_exprs, "_group": group_key}), "running"
    )

    carry = _compute_range_carries(partitioned, totals, previous).selectExpr(
        "struct(*) AS _carry"
    )
    join_condition = F.expr("_range = _carry._range AND _group = _carry._group")
    adjusted_exprs = {
        **{
            name: _add_carry(name).cast(partitioned.schema[name].dataType)
            for name in totals
        },
        **{name: F.expr(f"coalesce({name}, _carry.{name})") for name in previous},
    }
    joined = partitioned.join(F.broadcast(carry), join_condition, "left")
    return joined.withColumns(adjusted_exprs).drop(
        "_range", "_group", "_ends_group", "_carry"
    )


def _add_carry(name: str) -> Column:
    return F.expr(f"coalesce({name} + _carry.{name}, {name}, _carry.{name})")


def _compute_range_carries(
    partitioned: DataFrame, totals: Mapping[str, str], previous: Mapping[str, str]
) -> DataFrame:
    """Compute the carry-over from earlier ranges for each range's first and last group. No others can span ranges."""
    group_ends = partitioned.filter("_ends_group").selectExpr(
        "_range",
        "_group",
        *totals,
        *(f"coalesce({expr}, {name}) AS {name}" for name, expr in previous.items()),
    )
    boundary_groups = F.expr(
        "array_distinct(array(min_by(struct(*), _group), max_by(struct(*), _group))) AS outermost"
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_exprs = {
        **{name: F.sum(name).over(preceding_window) for name in totals},
        **{
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        },
    }
    return (
        group_ends.groupBy("_range")
        .agg(boundary_groups)
        .selectExpr("inline(outermost)")
        .withColumns(carry_exprs)
    )
