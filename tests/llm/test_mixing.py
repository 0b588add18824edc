import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows
from tillhouse.llm.cube import run_flight_phase, land
from tillhouse.llm.mixing import Mixture, mix_sources, build_mixing_plan

SOURCES = ["hot"] * 8 + ["web", "web", "Web", "books", "tiny", None]
ROWS = [
    (n, generate_text(n, random.Random(n).randint(1, 60)), SOURCES[n % len(SOURCES)])
    for n in range(700)
]
ROWS += [*EDGE_CASE_ROWS, (800, "", "wordless")]
SMALL_BLOCK_MIXTURE = Mixture((5, 2, 1), block_documents=24)


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    return build_mixing_plan(
        create_corpus_df(spark, ROWS), SMALL_BLOCK_MIXTURE
    ).collect()


@pytest.mark.parametrize(
    "sizes", [np.arange(500, 0, -1), np.full(50, 7), np.array([900, 1, 1, 1, 1, 0, 0])]
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    rng = np.random.default_rng(1)
    inclusion_probs = rng.random(len(sizes))
    balancing_vars = np.column_stack((sizes, np.ones(len(sizes))))
    updated_probs = run_flight_phase(inclusion_probs, balancing_vars, rng)
    assert updated_probs @ balancing_vars == pytest.approx(
        inclusion_probs @ balancing_vars
    )
    assert (
        np.count_nonzero(updated_probs % 1) <= 2
        and updated_probs.min() >= 0
        and updated_probs.max() <= 1
    )


def test_sampling_respects_inclusion_probabilities():
    rng = np.random.default_rng(2)
    inclusion_probs = np.array([0.1, 0.8, 0.5, 0.3, 0.6, 0.95])
    balancing_vars = np.column_stack(([90, 40, 20, 9, 5, 1], np.ones(6)))
    samples = np.array(
        [
            land(
                run_flight_phase(inclusion_probs, balancing_vars, rng),
                balancing_vars,
                rng,
            )
            for _ in range(1500)
        ]
    )
    assert set(samples.ravel()) == {0, 1}
    assert samples.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.045)


def test_targets_follow_weights_up_to_upsampling_cap(plan):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes)
    expected = [
        (doc_id, name, len(split_words(text)), sizes[name], float(targets[name]))
        for doc_id, text, name in ROWS
    ]
    assert_same_rows([row[:5] for row in plan], expected)


def test_word_and_document_counts_are_balanced_per_source(plan):
    for source in {row.source for row in plan}:
        rows = [row for row in plan if row.source == source]
        rate = rows[0].target / max(rows[0].source_size, 1)
        assert all(abs(row.copies - rate) < 1 for row in rows)
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) <= 3


def test_mix_matches_plan_regardless_of_partitioning(spark, plan):
    docs = create_corpus_df(spark, ROWS[::-1]).repartition(5)
    mixed_rows = mix_sources(docs, SMALL_BLOCK_MIXTURE).collect()
    assert set(mixed_rows) <= set(docs.collect())
    expected_counts = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_rows)
        == expected_counts
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = create_corpus_df(
        spark, [(n, generate_text(n, 10), ["a", None, "c"][n % 3]) for n in range(60)]
    )
    mixed_df = mix_sources(docs, Mixture({"a": 2, None: 1}, budget=0.5))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 20, None: 10}


def test_empty_corpus(spark):
    assert (
        build_mixing_plan(create_corpus_df(spark, []), SMALL_BLOCK_MIXTURE).collect()
        == []
    )
