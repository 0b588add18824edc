import random
import re
from collections import Counter
from functools import reduce
from operator import and_, or_

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows
from tillhouse.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    Policy,
    apply_policy,
    compute_quality_metrics,
    compute_rule_ablations,
    write_quality_metrics,
)

FAILING_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_phrases": f"{generate_text(2, 6)} {generate_text(3, 20)} {generate_text(2, 6)}",
    "repeated_lines": f"{generate_text(4, 40)}\nhome\nhome\nhome",
    "symbol_heavy": generate_text(5, 40).replace(" ", "# "),
    "odd_word_length": generate_text(6, 200, per_line=5).replace(" ", ""),
    "shouting": generate_text(7, 40).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "bullet_list": "- " + generate_text(8, 60).replace("\n", "\n• "),
    "cut_off_lines": generate_text(9, 60).replace("\n", "...\n"),
}
BOUNDARY_TEXTS = [
    generate_text(10, 10),
    f"{generate_text(11, 5)} {generate_text(12, 40)} {generate_text(11, 5)}",
]
ROWS = [*enumerate([*FAILING_TEXTS.values(), *BOUNDARY_TEXTS]), *EDGE_CASE_ROWS]
ROWS += [
    (
        100 + n,
        "".join(random.Random(n).choices(["a ", "b ", "a\n", "|\r\n", "\n"], k=n)),
    )
    for n in range(80)
]


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    return write_quality_metrics(
        create_corpus_df(spark, ROWS), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_metrics_match_brute_force(ledger):
    metrics_df = ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        metrics_df, [(doc_id, *measure(text)) for doc_id, text, *_ in ROWS]
    )


def test_each_rule_triggers_independently_and_boundary_values_pass(ledger):
    failed_rules = dict(apply_policy(ledger).select("doc_id", "failed_rules").collect())
    assert [failed_rules[doc_id] for doc_id in range(len(FAILING_TEXTS) + 2)] == [
        *([name] for name in FAILING_TEXTS),
        [],
        [],
    ]
    assert (
        failed_rules[9001]
        == failed_rules[9002]
        == failed_rules[9003]
        == ["too_few_words"]
    )
    assert failed_rules[-5] == []


def test_policy_versions_give_different_results_for_same_metrics(ledger):
    uppercase_df = ledger.filter(f"doc_id = {list(FAILING_TEXTS).index('shouting')}")
    assert apply_policy(uppercase_df, BASE_POLICY).select(
        "kept", "policy_version"
    ).first() == (True, 1)
    assert apply_policy(uppercase_df).select("kept", "policy_version").first() == (
        False,
        2,
    )


def test_ablations_match_toggling_each_rule(ledger):
    policy = Policy(9, ("too_few_words", "symbol_heavy", "repeated_lines"))
    rows = ledger.collect()
    expected = []
    for name, bit in RULE_BITS.items():
        changed_rows = [
            row
            for row in rows
            if bool(row.failures & policy.mask)
            != bool(row.failures & (policy.mask ^ bit))
        ]
        other_failures = [row.failures ^ bit for row in rows if row.failures & bit]
        word_count = sum(row.n_words for row in changed_rows)
        expected.append(
            (
                name,
                name in policy.rules,
                len(other_failures),
                len(changed_rows),
                word_count,
                reduce(and_, other_failures),
                reduce(or_, other_failures),
            )
        )
    assert_same_rows(compute_rule_ablations(ledger, policy), expected)


def test_empty_corpus(spark):
    metrics_df = compute_quality_metrics(create_corpus_df(spark, []))
    assert (
        apply_policy(metrics_df).collect()
        == compute_rule_ablations(metrics_df).collect()
        == []
    )
