"""Partition documents into shards of equal byte size, clustered by metadata with a k-d tree, in pure Spark SQL.

Each tree node is split along its widest dimension at the byte-weighted median. The exact medians for a level are
computed together, using running totals over a distributed sort. Only metadata is sorted, never text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.llm.documents import KEY_SQL, TEXT_BYTES_SQL, wrap_rows_with_key
from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.ordering import with_running_values
from tillhouse.scratch import materialize

# Capped because one row per tree node is broadcast.
MAX_SHARDS = 1 << 20


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return each input row's `key`, `doc_id`, `size`, `text_crc32`, `shard` and gapless index in the shard (`slot`).

    Specify either the number of `shards` or `target_bytes` per shard. A row's size is its text's UTF-8 byte length
    plus one, so null and empty texts have size 1. Numeric dimensions are scaled by their range, with null and
    non-finite values sorted first; other dimensions are treated as categorical and ordered by hash. Duplicate texts
    use the coordinates of the first by key and share a shard, unless a median falls among them: ties are broken by
    text and id, so even heavily skewed values or groups can be split. Slots are assigned in key order. Null and
    duplicate ids get no special handling. With very few rows, some shards stay empty.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either shards or target_bytes."
        )
    points = materialize(_build_document_points(docs, dimensions), "points")
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    total_bytes, *extents = points.agg(
        F.sum("size"), *(F.max(axis) - F.min(axis) for axis in axes)
    ).first()
    num_shards = (
        shards if target_bytes is None else -(-(total_bytes or 1) // target_bytes)
    )
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"There must be between 1 and {MAX_SHARDS} shards, not {num_shards}."
        )

    scaled_coords = F.array(
        *(F.col(axis) / (extent or 1.0) for axis, extent in zip(axes, extents))
    )
    text_coords = points.groupBy("text_hash").agg(
        F.min(F.struct("key", scaled_coords.alias("place")))["place"].alias("place")
    )
    nodes = join_group_summary(
        points.drop(*axes), text_coords, ["text_hash"]
    ).selectExpr("*", "0 AS shard", f"{num_shards} AS leaves")
    nodes = materialize(nodes, "nodes")
    for _ in range((num_shards - 1).bit_length()):
        nodes = _split_at_medians(nodes, len(axes))
    assignment = with_running_values(
        nodes.select("key", "size", "text_crc32", "shard"),
        ["shard"],
        ["key"],
        totals={"slot": "1"},
    )
    return assignment.selectExpr(
        "key", "key.doc_id", "size", "text_crc32", "shard", "slot - 1 AS slot"
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each full `row` and its `slot` to Parquet, partitioned by shard and sorted by slot.

    For duplicate keys, the first row is written once for each of the key's slots.
    """
    rows = (
        wrap_rows_with_key(docs)
        .dropDuplicates(["key"])
        .join(assignment, "key")
        .select("shard", "slot", "row")
    )
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def _build_document_points(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    coordinates = []
    for index, dimension in enumerate(dimensions):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            coordinate = F.when(
                F.abs(value.cast("double")) < float("inf"), value.cast("double")
            )
        else:
            coordinate = F.xxhash64(value).cast("double")
        coordinates.append(coordinate.alias(f"axis_{index}"))
    return docs.select(
        F.expr(f"{KEY_SQL} AS key"),
        F.expr(f"xxhash64({TEXT_BYTES_SQL}) AS text_hash"),
        F.expr(f"length({TEXT_BYTES_SQL}) + 1L AS size"),
        F.expr(f"crc32({TEXT_BYTES_SQL}) AS text_crc32"),
        *coordinates,
    )


def _split_at_medians(points: DataFrame, num_dimensions: int) -> DataFrame:
    """Split every node at the current tree level.

    A node is represented by its first `shard` and its number of `leaves`. An odd number is split proportionally.
    """
    extents = (
        f"coalesce(max(place[{axis}]) - min(place[{axis}]), 0)"
        for axis in range(num_dimensions)
    )
    widths = f"array({', '.join(extents)})"
    nodes = points.groupBy("shard").agg(
        F.expr("sum(size) AS node_size"),
        F.expr(f"int(array_position({widths}, array_max({widths}))) - 1 AS axis"),
    )
    projected = points.join(F.broadcast(nodes), "shard").withColumn(
        "along", F.expr("place[axis]")
    )
    cumulative = with_running_values(
        projected, ["shard"], ["along", "text_hash", "key"], totals={"through": "size"}
    )
    left_leaves = "int(leaves DIV 2)"
    goes_left = f"through - size / 2 < node_size * ({left_leaves} / leaves)"
    child_columns = {
        "shard": F.expr(f"IF({goes_left}, shard, shard + {left_leaves})"),
        "leaves": F.expr(f"IF({goes_left}, {left_leaves}, leaves - {left_leaves})"),
    }
    return cumulative.withColumns(child_columns).select(*points.columns)
