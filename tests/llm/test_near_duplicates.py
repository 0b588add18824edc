from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    replace_random_words,
)
from tests.llm.groups import find_component_roots
from tests.support import assert_same_rows
from tillhouse.llm.batches import Ragged
from tillhouse.llm.near_duplicates import (
    MinMaxHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)

WORDS = generate_text(1, 400).split()
TEXTS = [
    *(replace_random_words(generate_text(2, 150), n % 9, n) for n in range(90)),
    *(" ".join(WORDS[start : start + 104]) for start in range(0, 200, 12)),
    *(f"{generate_text(3, 60)} {generate_text(300 + n, n)}" for n in range(40)),
    # Sharing six of eight shingles is exactly at the Jaccard threshold; five is below it.
    *(
        " ".join(generate_text(seed, 12).split()[:count])
        for seed, count in ((4, 12), (4, 10), (5, 12), (5, 9))
    ),
    "É a",
    "é a",
    "é\tA ",
]
ROWS = [
    *((n * 37 % 211, text) for n, text in enumerate(TEXTS)),
    (None, generate_text(2, 150)),
    *EDGE_CASE_ROWS,
]


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


@pytest.fixture(scope="module")
def leaders():
    """Map each distinct row to the canonical (lowest ID) row of its near-duplicate group."""
    rows = sorted(
        {row[:2] for row in ROWS}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    shingle_sets = list(enumerate(get_shingles(text) for _, text in rows))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    return {
        rows[node]: rows[root]
        for node, root in find_component_roots(range(len(rows)), edges).items()
    }


def test_groups_match_brute_force(spark, leaders):
    expected = [
        (
            doc_id,
            len(get_shingles(text)),
            leaders[doc_id, text][0],
            leaders[doc_id, text][0] == doc_id,
        )
        for doc_id, text, *_ in ROWS
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_corpus_df(spark, ROWS)), expected
    )


def test_keeps_one_row_per_group(spark, leaders):
    docs = create_corpus_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(leaders.values()))


def test_signatures_estimate_jaccard_and_lsh_finds_pairs_at_threshold():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (2000, 40), np.uint64)
    config = MinMaxHashConfig()
    left, right = (
        config.signatures(Ragged.with_sizes(subset.ravel(), [35] * 2000))
        for subset in (shingle_hashes[:, :35], shingle_hashes[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 1.05 * 0.75 * 0.25 / left.shape[1]
    assert (config.buckets(left) == config.buckets(right)).any(axis=1).all()


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
