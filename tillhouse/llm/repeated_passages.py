"""Exact substring deduplication with a partitioned suffix array (based on Lee et al., 2022).

A *window* is a substring of `length` bytes. It is a duplicate if the same bytes occur in a document with a lower
key, or at an earlier offset in the same document. Identical windows are adjacent in a suffix array.

A suffix array over the whole corpus would not fit in memory, so suffixes are bucketed by their window's *anchor*
(minimizer): its lowest-hash substring of one third the window length. Identical windows share an anchor, as do
runs of consecutive windows, which are shuffled together as one *fragment* of text.

1. Count anchors without shuffling any text. Windows whose anchor occurs only once are not duplicates.
2. Extract fragments for all other windows and deduplicate them before the shuffle.
3. Split buckets with too many distinct fragments, using a longer substring shared by their windows.
4. Sort each bucket's suffixes and mark the earliest in each run of identical windows as the first occurrence.

All remaining windows are duplicates, so no join back to the occurrences of a frequent passage is needed. Hashes
only determine partitioning; windows are compared byte by byte.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import complement_ranges
from tillhouse.llm.batches import (
    Ragged,
    iter_chunk_bounds,
    hash_ngrams,
    map_texts,
    hash_spans,
    expand_ranges,
)
from tillhouse.llm.documents import KEY_SQL, KEY_TYPE, TEXT_BYTES_SQL, build_key_sql
from tillhouse.llm.suffix_sort import rank_suffixes
from tillhouse.scratch import materialize, materialize_and_release
from tillhouse.session import get_shuffle_partitions

_RANGES_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = f"doc_id long, n_bytes long, removed {_RANGES_TYPE}, kept binary"
_END_SENTINEL = str(2**31 - 1)
_WINDOWS_PER_CHUNK = 1 << 16
_SORT_BATCH_BYTES = 1 << 17
# Oversized buckets are split into short runs of windows first, then into single windows if still oversized.
_SPLIT_WIDTHS = (8, 1)


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, bucket_fragments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a duplicate window of `length` bytes, as detected in the original input.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte ranges (`start`, `end`), and the
    `kept` bytes. A removal can split a multi-byte character. Null text is treated as empty, text shorter than a
    window is unchanged, and long text is processed in overlapping chunks. Windows never span documents. Null ids
    sort last, and different texts with the same id are ordered by hash. Identical rows are treated as one
    document, but each still produces an output row.
    """
    texts = docs.selectExpr(f"{KEY_SQL} AS key", f"{TEXT_BYTES_SQL} AS text")
    all_chunks = _extract_candidate_chunks(
        texts.withColumn("fresh", F.lit(None).cast(_RANGES_TYPE)), length
    )
    unique_ranges = _merge_ranges_by_document(
        _find_unique_anchor_ranges(all_chunks, length)
    )

    candidate_chunks = _extract_candidate_chunks(
        texts.join(unique_ranges, "key", "left"), length
    )
    schema = f"key {KEY_TYPE}, start int, anchor_at int, bucket long, text binary"
    fragments = _deduplicate_fragments(
        map_texts(candidate_chunks, partial(_extract_fragments, length), schema)
    )
    first_occurrences = (
        _split_oversized_buckets(fragments, length, bucket_fragments)
        .repartition(get_shuffle_partitions(docs.sparkSession), "bucket")
        .sortWithinPartitions("bucket", "key", "start")
        .mapInArrow(
            partial(_find_first_occurrences, length),
            f"key {KEY_TYPE}, start int, end int",
        )
    )
    non_duplicates = _merge_ranges_by_document(
        first_occurrences.unionByName(unique_ranges.selectExpr("key", "inline(fresh)"))
    )

    annotated = texts.join(non_duplicates, "key", "left").selectExpr(
        "key.doc_id", "text", f"{_candidate_ranges_sql(length)} AS repeats"
    )
    return map_texts(
        annotated, partial(_remove_duplicate_ranges, length), _RESULT_SCHEMA
    )


def _candidate_ranges_sql(length: int) -> str:
    """Build SQL for a text's window ranges that are not in `fresh`, the known first occurrences."""
    return complement_ranges("fresh", f"length(text) - {length - 1}")


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each key's window ranges into `fresh`, merging adjacent ones. The text length bounds the array size."""
    grouped = ranges.groupBy("key").agg(
        F.expr("collect_list(struct(start, end)) AS ranges")
    )
    merged_sql = complement_ranges(
        complement_ranges("ranges", _END_SENTINEL), _END_SENTINEL
    )
    return materialize_and_release(
        grouped.selectExpr("key", f"{merged_sql} AS fresh"), "fresh-windows"
    )


def _extract_candidate_chunks(texts: DataFrame, length: int) -> DataFrame:
    """Extract the text of the windows not in `fresh` as bounded chunks, each with its `start` offset."""
    size_sql = f"least(gap.end - at, {_WINDOWS_PER_CHUNK}) + {length - 1}"
    chunk_sql = f"struct(at AS start, substring(text, at + 1, {size_sql}) AS text)"
    split_gap_sql = f"gap -> transform(sequence(gap.start, gap.end - 1, {_WINDOWS_PER_CHUNK}), at -> {chunk_sql})"
    return texts.selectExpr(
        "key",
        f"inline(flatten(transform({_candidate_ranges_sql(length)}, {split_gap_sql})))",
    )


def _find_unique_anchor_ranges(chunks: DataFrame, length: int) -> DataFrame:
    runs = map_texts(
        chunks,
        partial(_list_anchor_runs, length),
        f"key {KEY_TYPE}, start int, end int, bucket long",
    )
    # Primitive numeric columns keep this a hash aggregation. The minimums are only used for single-row groups.
    min_exprs = [
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "start", "end")
    ]
    anchor_counts = (
        runs.select("*", "key.*")
        .groupBy("bucket")
        .agg(F.expr("count(*) AS occurrences"), *min_exprs)
    )
    return anchor_counts.filter("occurrences = 1").selectExpr(
        f"{build_key_sql('doc_id', 'text_hash')} AS key", "start", "end"
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each fragment. All windows in later copies are duplicates."""
    earliest = fragments.groupBy("bucket", "anchor_at", "text").agg(
        F.expr("min(struct(key, start)) AS place")
    )
    return materialize_and_release(
        earliest.select("bucket", "anchor_at", "text", "place.*"), "fragments"
    )


def _split_oversized_buckets(
    fragments: DataFrame, length: int, max_fragments: int
) -> DataFrame:
    """Redistribute the windows into buckets of at most `max_fragments` distinct fragments to limit skew."""
    within_limit = []
    for width in _SPLIT_WIDTHS:
        oversized = materialize(
            fragments.groupBy("bucket")
            .count()
            .filter(f"count > {max_fragments}")
            .select("bucket"),
            "crowded",
        )
        if oversized.isEmpty():
            break
        within_limit.append(fragments.join(oversized, "bucket", "left_anti"))
        fragments = _deduplicate_fragments(
            _split_by_anchor_offset(
                fragments.join(oversized, "bucket", "left_semi"),
                length,
                min(width, length),
            )
        )
    return reduce(DataFrame.unionByName, [*within_limit, fragments]).drop("anchor_at")


def _split_by_anchor_offset(fragments: DataFrame, length: int, width: int) -> DataFrame:
    """Split fragments by the anchor's offset within each window, with `width` consecutive offsets per split.

    The windows in a split share all but `width - 1` of their bytes, and the shared bytes determine the new bucket.
    """
    last_window_sql = f"(length(text) - {length})"
    offsets_sql = f"explode(sequence(int((anchor_at - {last_window_sql}) DIV {width} * {width}), anchor_at, {width}))"
    splits = fragments.selectExpr("*", f"{offsets_sql} AS nearest").selectExpr(
        "*",
        f"greatest(anchor_at - nearest - {width - 1}, 0) AS low",
        f"least(anchor_at - nearest, {last_window_sql}) AS high",
    )
    return splits.selectExpr(
        "key",
        "start + low AS start",
        "anchor_at - low AS anchor_at",
        f"xxhash64(nearest, substring(text, anchor_at - nearest + 1, {length - width + 1})) AS bucket",
        f"substring(text, low + 1, high - low + {length}) AS text",
    )


def _find_anchor_runs(texts: Ragged, length: int) -> tuple[np.ndarray, ...]:
    """Return text index, start, size, anchor start and anchor hash for each maximal run of windows sharing an anchor."""
    anchor_bytes = max(length // 3, 1)
    gram_hashes = hash_ngrams(texts.values, anchor_bytes)
    # Pack the position into the low 32 bits so that ties on the minimum hash resolve to the leftmost position.
    minimizers = gram_hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    covered = 1
    grams_per_window = length - anchor_bytes + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    window_ends = texts.offsets[1:] - length + 1
    is_boundary = np.concatenate(([True], minimizers[1:] != minimizers[:-1], [True]))
    is_boundary[texts.offsets[:-1]] = is_boundary[window_ends] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] < window_ends[text_idx]
    run_starts = bounds[:-1][within_text]
    anchors = minimizers[run_starts].astype(np.uint32).astype(np.int64)
    hashes = hash_spans(
        texts.values, anchors, np.full(len(anchors), anchor_bytes)
    ).view(np.int64)
    return (
        text_idx[within_text],
        run_starts,
        np.diff(bounds)[within_text],
        anchors,
        hashes,
    )


def _places(
    batch: pa.RecordBatch, texts: Ragged, text_idx: np.ndarray, positions: np.ndarray
) -> dict:
    """Convert positions in a batch's buffer to a document `key` and a `start` offset within that document."""
    starts = batch["start"].to_numpy()[text_idx] + positions - texts.offsets[text_idx]
    return {"key": batch["key"].take(text_idx), "start": starts.astype(np.int32)}


def _list_anchor_runs(length: int, batch: pa.RecordBatch, texts: Ragged) -> dict:
    text_idx, run_starts, sizes, _, hashes = _find_anchor_runs(texts, length)
    locations = _places(batch, texts, text_idx, run_starts)
    return {
        **locations,
        "end": locations["start"] + sizes.astype(np.int32),
        "bucket": hashes,
    }


def _extract_fragments(length: int, batch: pa.RecordBatch, texts: Ragged) -> dict:
    text_idx, run_starts, sizes, anchors, hashes = _find_anchor_runs(texts, length)
    return {
        **_places(batch, texts, text_idx, run_starts),
        "anchor_at": (anchors - run_starts).astype(np.int32),
        "bucket": hashes,
        "text": texts.pieces(run_starts, sizes + length - 1).as_binary(),
    }


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches, never splitting a bucket across batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        buckets = batch["bucket"].to_numpy()
        bucket_bounds = np.flatnonzero(
            np.concatenate(([True], buckets[1:] != buckets[:-1], [True]))
        )
        chunk_bounds = iter_chunk_bounds(
            Ragged.of_bytes(batch["text"]).offsets[bucket_bounds], _SORT_BATCH_BYTES
        )
        *complete, pending = (
            batch[bucket_bounds[start] : bucket_bounds[end]]
            for start, end in chunk_bounds
        )
        yield from complete
    if pending is not None:
        yield pending


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that are first occurrences. Each bucket must be sorted by `key` and `start`."""
    for batch in _rebatch_by_bucket(batches):
        texts = Ragged.of_bytes(batch["text"])
        starts = expand_ranges(texts.offsets[:-1], texts.sizes() - length + 1)
        ranks = rank_suffixes(texts.values, starts, length)
        min_start_by_rank = np.full(len(starts), len(texts.values))
        np.minimum.at(min_start_by_rank, ranks, starts)
        first_starts = starts[min_start_by_rank[ranks] == starts]

        text_idx = np.searchsorted(texts.offsets, first_starts, "right") - 1
        bounds = np.flatnonzero(
            np.concatenate(
                (
                    [True],
                    (np.diff(first_starts) != 1) | (np.diff(text_idx) != 0),
                    [True],
                )
            )
        )
        locations = _places(
            batch, texts, text_idx[bounds[:-1]], first_starts[bounds[:-1]]
        )
        yield pa.record_batch(
            {**locations, "end": locations["start"] + np.diff(bounds).astype(np.int32)}
        )


def _remove_duplicate_ranges(length: int, batch: pa.RecordBatch, texts: Ragged) -> dict:
    duplicate_ranges = batch["repeats"]
    text_idx = np.repeat(
        np.arange(len(duplicate_ranges)), duplicate_ranges.value_lengths().to_numpy()
    )
    starts, ends = (field.to_numpy() for field in duplicate_ranges.flatten().flatten())
    ends = ends + length - 1
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_new_range]
    starts = starts[is_new_range]
    ends = ends[np.roll(is_new_range, -1)]

    bounds = (np.column_stack((starts, ends)) + texts.offsets[text_idx, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(bounds) + 1) % 2 == 0,
        np.diff(bounds, prepend=0, append=len(texts.values)),
    )
    output_sizes = texts.sizes() - np.bincount(
        text_idx, ends - starts, len(duplicate_ranges)
    ).astype(np.int64)
    list_offsets = np.searchsorted(
        text_idx, np.arange(len(duplicate_ranges) + 1)
    ).astype(np.int32)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.sizes(),
        "removed": pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
        "kept": Ragged.with_sizes(texts.values[keep_mask], output_sizes).as_binary(),
    }
