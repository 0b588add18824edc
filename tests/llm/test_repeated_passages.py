import random
import re
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.suffix_sort import rank_suffixes


def brute_force_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return [results[row[:2]] for row in rows]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"ab", b"a" * 23]), max_size=60).map(
        b"".join
    ),
    st.integers(1, 70),
)
def test_suffix_ranks_match_naive_sort(data, depth):
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    sorted_prefixes = sorted(prefixes)
    assert ranks.tolist() == [
        bisect_left(sorted_prefixes, prefix) for prefix in prefixes
    ]


@pytest.mark.parametrize("bucket_fragments", [1024, 2])
def test_passage_removal_matches_brute_force(spark, bucket_fragments):
    passage = generate_text(1, 70)
    line = generate_text(2, 10)
    min_length_passage = "".join(random.Random(3).choices("ABCDEFGH", k=100))
    texts = [
        f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 30)}"
        for n in range(20)
    ]
    texts += [
        f"{generate_text(100 + n % 15, 12)}{line}{generate_text(200 + n % 4, 12)}"
        for n in range(30)
    ]
    texts += [
        passage,
        passage,
        *(replace_random_words(passage, 2, n) for n in range(10)),
        "spam é " * 200,
    ]
    texts += [
        f"1{min_length_passage}1",
        f"2{min_length_passage[:99]}2",
        f"3{min_length_passage}3",
        min_length_passage[:50],
        min_length_passage[50:],
        EDGE_CASE_ROWS[-2][1][65_000:67_000],
    ]
    rows = [
        *((n * 37 % 101, text) for n, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
        (None, passage),
    ]
    result = remove_repeated_passages(
        create_corpus_df(spark, rows), bucket_fragments=bucket_fragments
    )
    assert_same_rows(result, brute_force_dedup(rows, 100))


def test_short_windows_with_binary_alphabet(spark):
    rows = [(n, "".join(random.Random(n).choices("ab", k=5 * n))) for n in range(40)]
    assert_same_rows(
        remove_repeated_passages(
            create_corpus_df(spark, rows), 13, bucket_fragments=20
        ),
        brute_force_dedup(rows, 13),
    )


def test_empty_corpus(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
