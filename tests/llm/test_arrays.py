import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.support import create_df
from tillhouse.llm.arrays import running, complement_ranges
from tillhouse.llm.batches import Ragged, iter_chunk_bounds, hash_ngrams, hash_words


def test_running_aggregates_carry_across_block_boundaries(spark):
    arrays = [
        random.Random(size).choices(range(1000), k=size)
        for size in (0, 1, 63, 64, 65, 128, 1000)
    ]
    df = create_df(spark, "numbers array<int>", [(array,) for array in arrays])
    result = df.selectExpr(
        running("numbers", "a + b"), running("numbers", "greatest(a, b)")
    ).collect()
    assert list(map(tuple, result)) == [
        (list(accumulate(array)), list(accumulate(array, max))) for array in arrays
    ]


def test_complement_ranges_returns_gaps(spark):
    df = create_df(
        spark,
        "ranges array<struct<start: int, end: int>>",
        [(None,), ([(7, 10), (0, 2), (2, 4)],)],
    )
    result = [
        list(map(tuple, row[0]))
        for row in df.selectExpr(complement_ranges("ranges", "10")).collect()
    ]
    assert result == [[(0, 10)], [(4, 7)]]


@given(st.lists(st.text("aAbé\x00 \n\t", max_size=30), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    encoded = [text.encode() for text in texts]
    hashes = hash_words(Ragged.of_bytes(pa.array(encoded)))
    assert hashes.sizes().tolist() == [len(text.split()) for text in encoded]
    words = [word for text in encoded for word in text.lower().split()]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@given(st.binary(max_size=60), st.integers(1, 20))
def test_ngram_hashes_are_independent_of_context(data, width):
    symbols = np.frombuffer(data, np.uint8)
    expected = [
        hash_ngrams(symbols[start : start + width], width)[0]
        for start in range(len(data) - width + 1)
    ]
    assert hash_ngrams(symbols, width).tolist() == expected


def test_chunks_respect_size_limit_except_for_oversized_sequences():
    assert list(iter_chunk_bounds(np.array([0, 3, 5, 5, 50, 51]), 5)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
