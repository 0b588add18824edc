import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import assert_same_rows, create_df
from tillhouse.llm import qgram_search
from tillhouse.llm.decontamination import build_contamination_report, drop_contaminated
from tillhouse.llm.qgram_search import MatchRule, PassageIndex

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [(item_id, generate_text(700 + item_id, 30)) for item_id in range(5)]
EDGE_CASE_ITEMS = [
    (None, generate_text(710, 30)),
    (6, None),
    (7, ""),
    (8, "one"),
    BENCHMARK_ITEMS[0],
]


def normal(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for row, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [row]
        for column, char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (char != pattern_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(text, num_edits, rng):
    """Return a copy of the text with synthetic typos at random positions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "x", "a"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("seed", range(12))
def test_search_matches_brute_force_alignment(seed, monkeypatch):
    monkeypatch.setattr(
        qgram_search, "_CHARACTERS_AT_ONCE", 150 if seed % 2 else 10_000
    )
    rng = random.Random(seed)
    rule = MatchRule(window=20, edits=3, stride=7, gram=4, shortest=10)
    passages = [
        "".join(rng.choices("abcÉ ,", k=size)) for size in (4, 16, 22, 45, 0, 60)
    ]
    texts = ["", " "]
    texts += [
        add_typos(rng.choice(passages)[rng.randrange(6) :], rng.randrange(7), rng)
        for _ in range(12)
    ]
    windows = [
        passage[min(start, max(len(passage) - 20, 0)) :][:20]
        for passage in map(normal, passages)
        if len(passage) >= 10
        for start in range(0, max(len(passage) - 20, 0) + 7, 7)
    ]
    expected = [
        [text_idx, window_idx, distance]
        for text_idx, text in enumerate(texts)
        for window_idx, window in enumerate(windows)
        if (distance := min_substring_edit_distance(window, normal(text)))
        <= len(window) * 3 // 20
    ]
    index = PassageIndex([passage.encode() for passage in passages], rule)
    assert index.search([text.encode() for text in texts]).tolist() == expected != []


def test_finds_single_window_quote_at_any_offset():
    passage = "".join(random.Random(0).choices("abcdefghijklmnop", k=120))
    # Add synthetic typos to each quote, using all three allowed edits.
    windows = [passage[start : start + 50] for start in range(71)]
    quotes = [
        "".join("x" if pos in (12, 25, 38) else char for pos, char in enumerate(text))
        for text in windows
    ]
    matches = PassageIndex([passage.encode()], MatchRule()).search(
        [quote.encode() for quote in quotes]
    )
    assert len(set(matches[:, 0])) == len(quotes)
    assert matches.tolist() == [[start, start, 3] for start in range(71)]


def test_searches_repetitive_text_in_batches():
    index = PassageIndex([b"a" * 120], MatchRule())
    assert len(index.search([b"a" * 5000])) == index.window_counts[0]


def test_rejects_rule_too_loose_for_qgram_lemma():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(edits=10)


@pytest.mark.parametrize("block_chars", [10_000, 500])
def test_report_flags_only_contaminated_documents(spark, block_chars):
    contaminated_rows = [
        (1, f"{generate_text(1, 20_000)} {BENCHMARK_ITEMS[0][1]}", [0]),
        (
            2,
            f"{BENCHMARK_ITEMS[1][1].upper().replace(' ', ',  ')} {generate_text(2, 50)} {BENCHMARK_ITEMS[2][1]}",
            [1, 2],
        ),
        (
            3,
            generate_text(3, 50)
            + add_typos(BENCHMARK_ITEMS[3][1], 8, random.Random(3)),
            [3],
        ),
        (None, generate_text(4, 50) + BENCHMARK_ITEMS[4][1][40:100], [4]),
        (9008, EDGE_CASE_ITEMS[0][1], []),
    ]
    clean_rows = [
        (6, BENCHMARK_ITEMS[4][1][:35], None),
        (7, BENCHMARK_ITEMS[4][1][35:70], None),
        *EDGE_CASE_ROWS,
    ]
    docs = create_corpus_df(spark, [row[:2] for row in contaminated_rows + clean_rows])
    report = build_contamination_report(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        block_chars=block_chars,
    )
    expected = [
        (doc_id, True, item_ids) for doc_id, _, item_ids in contaminated_rows
    ] + [(row[0], False, []) for row in clean_rows]
    assert_same_rows(report.drop("coverage"), expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = create_corpus_df(spark, [(9007, BENCHMARK_ITEMS[0][1]), *EDGE_CASE_ROWS])
    assert_same_rows(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)),
        create_corpus_df(spark, EDGE_CASE_ROWS),
    )


def test_empty_tables(spark):
    assert (
        build_contamination_report(
            create_corpus_df(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        ).collect()
        == []
    )
    assert drop_contaminated(
        create_corpus_df(spark, EDGE_CASE_ROWS), create_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)
