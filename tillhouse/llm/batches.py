"""Helpers for tasks that process a batch of texts as one flat buffer."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array backed by a flat buffer. Sequence i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def with_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Create a view of a binary Arrow column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def pieces(self, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Copy the given spans of `values` into a new ragged array."""
        return Ragged.with_sizes(self.values[expand_ranges(starts, sizes)], sizes)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).as_lists()


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def iter_chunk_bounds(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield [start, end) sequence indices for chunks of up to `max_size` values. A longer sequence is its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices whose binary `text` column holds about `max_bytes` bytes."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            Ragged.of_bytes(batch["text"]).offsets, max_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, Ragged], dict[str, Any]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map `func` over size-bounded batches with a binary `text`. It takes a batch and its texts and returns columns."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_bytes):
            result = pa.record_batch(func(batch, Ragged.of_bytes(batch["text"])))
            if result.num_rows:
                yield result

    return df.mapInArrow(process_partition, schema)


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _CallOnUnpickle:
    """Unpickles as the result of calling `func(*args)`."""

    def __init__(self, func: Callable[..., Any], args: tuple):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Broadcast:
    """Like `share(spark, factory(*args))`, but build the object on each worker so the driver never holds it."""
    return share(spark, _CallOnUnpickle(factory, args))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values in which each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into 64-bit hashes. The result depends on the order of the arrays."""
    combined = np.zeros_like(arrays[0], np.uint64)
    for array in arrays:
        combined = mix64(combined + _GOLDEN_GAMMA + array)
    return combined


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes at every offset as a uint64, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes of non-empty byte spans of any length."""
    n_chunks = (sizes + 7) >> 3
    offsets = expand_ranges(np.zeros_like(n_chunks), n_chunks) << 3
    remaining = np.repeat(sizes, n_chunks) - offsets
    values = (
        sliding_uint64(data, "<")[np.repeat(starts, n_chunks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(values) + remaining.view(np.uint64) * _GOLDEN_GAMMA),
        np.cumsum(n_chunks) - n_chunks,
    )


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a fast 32-bit hash of every n-gram of `ngram_size` symbols. Only the high bits are well mixed."""
    hashes = symbols * np.uint32(0x9E3779B1)
    current_size = 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = (
            hashes[:-step] * np.uint32(pow(0x85EBCA6B, current_size, 1 << 32))
            + hashes[step:]
        )
        current_size += step
    return hashes


def hash_words(texts: Ragged) -> Ragged:
    """Split each text on ASCII whitespace and hash the words, lowercasing ASCII letters first."""
    data = texts.values
    in_word = np.concatenate(
        ([False], (data != 32) & (data - np.uint8(9) > 4), [False])
    )
    is_continuation = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word[1:] & ~is_continuation)
    ends = np.flatnonzero(in_word[:-1] & ~is_continuation)
    lowercased = data + (data - np.uint8(65) < 26) * np.uint8(32)
    return Ragged(
        hash_spans(lowercased, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
    )
