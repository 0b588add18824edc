"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference (PFOR) blocks.

A token directory holds two Parquet tables, so Spark can commit it on any file system and retried tasks leave no
partial output. Each row of `segments` holds consecutive whole documents: their ids, token counts, and tokens as
`blocks` in the `pfor` format. Its `offset` is the number of preceding tokens in its `part`, a range partition of
document ids. `parts` holds each partition's start and end offsets in the stream, and is written last.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Ragged,
    iter_chunk_bounds,
    broadcast_factory,
    slice_text_batches,
)
from tillhouse.llm.documents import KEY_SQL, TEXT_SQL
from tillhouse.llm.pfor import pack, unpack
from tillhouse.llm.tokenizing import TextEncoder

_SEGMENTS_SCHEMA = "part long, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, blocks binary"
_PARTS_SCHEMA = "part long, part_start long, part_end long"
_SEGMENT_TOKENS = 1 << 16
_SLICE_BYTES = 3 << 20


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, percentile: float = 90
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    A null or empty text yields only `end_id`, and invalid UTF-8 is replaced with U+FFFD. Rows are not deduplicated.
    Rows with the same id are ordered by a hash of their text, and null ids come last. An empty corpus produces a
    directory with no segments.
    """
    spark = docs.sparkSession
    encoder = broadcast_factory(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.selectExpr(f"{KEY_SQL} AS key", f"{TEXT_SQL} AS text").select(
        "key.*", "text"
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = sorted_texts.selectExpr(
        "doc_id", "binary(make_valid_utf8(text)) AS text"
    ).mapInArrow(partial(_pack_part, encoder, end_id, percentile), _SEGMENTS_SCHEMA)
    segments.write.option("parquet.enable.dictionary", False).parquet(
        f"{path}/segments", compression="none"
    )
    encoder.destroy()

    # Collects only one row per write task, regardless of corpus size.
    part_sizes = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.expr("sum(n_tokens) AS size"))
        .toArrow()
        .sort_by("part")
    )
    bounds = np.cumsum([0, *part_sizes["size"].to_pylist()])
    parts = pa.table(
        {"part": part_sizes["part"], "part_start": bounds[:-1], "part_end": bounds[1:]}
    )
    spark.createDataFrame(parts).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored `doc_id`, its `start` offset in the stream, and its `ids` as little-endian 32-bit values."""
    segments = _read_segments(spark, path).join(
        F.broadcast(_read_parts(spark, path)), "part"
    )
    segments_with_start = segments.selectExpr(
        "part_start + offset AS start", "doc_ids", "doc_tokens", "blocks"
    )
    return segments_with_start.mapInArrow(
        _unpack_documents, "doc_id long, start long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> np.ndarray:
    """Return the token ids in the stream range `[start, stop)`, such as one training sequence.

    Only the partitions and blocks that overlap the range are read and decoded.
    """
    overlapping_parts = _read_parts(spark, path).filter(
        f"part_start < {stop} AND part_end > {start}"
    )
    chunks = [np.empty(0, np.uint32)]
    for part, part_start, _ in sorted(overlapping_parts.collect()):
        local_start = start - part_start
        local_stop = stop - part_start
        segments = _read_segments(spark, path).filter(
            f"part = {part} AND offset < {local_stop} AND offset + n_tokens > {local_start}"
        )
        for offset, blocks in sorted(segments.select("offset", "blocks").collect()):
            chunks.append(
                unpack(blocks, max(local_start - offset, 0), local_stop - offset)
            )
    return np.concatenate(chunks)


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")


def _pack_part(
    encoder: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        ids = encoder.value.encode(Ragged.of_bytes(batch["text"]))
        ids = Ragged.with_sizes(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes() + 1
        )
        doc_bounds = np.array(
            [0, *(end for _, end in iter_chunk_bounds(ids.offsets, _SEGMENT_TOKENS))],
            np.int32,
        )
        token_bounds = ids.offsets[doc_bounds]
        yield pa.record_batch(
            {
                "part": np.full(len(token_bounds) - 1, partition_id),
                "offset": tokens_written + token_bounds[:-1],
                "n_tokens": np.diff(token_bounds),
                "doc_ids": pa.ListArray.from_arrays(doc_bounds, batch["doc_id"]),
                "doc_tokens": pa.ListArray.from_arrays(doc_bounds, ids.sizes()),
                "blocks": [
                    pack(values, percentile)
                    for values in np.split(ids.values, token_bounds[1:-1])
                ],
            }
        )
        tokens_written += len(ids.values)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, doc_tokens, blocks in zip(*batch.columns):
            ids = Ragged.with_sizes(
                unpack(blocks.as_py()).astype("<u4", copy=False),
                doc_tokens.values.to_numpy(),
            )
            starts = start.as_py() + ids.offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids.values, "start": starts, "ids": ids.as_binary()}
            )
