"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df
from tests.support import create_df
from tillhouse.llm.boosting import fit_boosted_trees
from tillhouse.llm.personal_data import find_personal_data, fit_span_model
from tillhouse.llm.span_examples import generate_synthetic_examples


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
TEXT_FRAGMENTS = [
    *"@.+- ()\n_é😀a",
    "b.org",
    "x@y.z",
    "1.",
    "255",
    "256",
    "0007",
    "1.2.3.4",
    "+1 555",
    "4111 1111 1111 1111",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, model):
    rows = [
        (doc_id, "".join(random.Random(doc_id).choices(TEXT_FRAGMENTS, k=40)))
        for doc_id in range(400)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (500, "1 " * 20_000),
        (501, "a@b" + ".c" * 20_000),
        (502, "😀 x@y.zz 10.0.0.1" * 2000),
    ]
    result = find_personal_data(create_corpus_df(spark, rows), model).collect()
    assert [row.doc_id for row in result] == [row[0] for row in rows]
    for (_, text, *_), row in zip(rows, result):
        expected = [
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        assert sorted(span[:3] for span in row.spans if span.base) == sorted(expected)
        redacted_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for pos, char in enumerate(text or "") if pos not in redacted_positions
        )
        assert re.sub("<[a-z]+>", "", row.redacted) == remaining_text


def test_classifies_additional_spans_by_format_and_context(spark, model):
    cases = {
        "Please call 2025550143 after noon.": "Please call <phone> after noon.",
        "Our office, (202) 555-0188, is closed.": "Our office, <phone>, is closed.",
        "Ask jane [at] example [dot] org about it.": "Ask <email> about it.",
        "Merci à rené.dupont@example.fr pour tout.": "Merci à <email> pour tout.",
        "Use the card 4111 1111 1111 1111 12 29 now.": "Use the card <card> 12 29 now.",
        "It came from 2001:db8::8a2e:370:7334 today.": "It came from <ip> today.",
        "Ring +1 (202) 555-0143 or mail a@b.cd!": "Ring <phone> or mail <email>!",
    }
    clean_texts = [
        "Your order 2025550143 has shipped.",
        "We met on 2024-03-15 at 10:30:00.",
        "It ran 1990-2005, at 1499.99.",
    ]
    result = find_personal_data(
        create_corpus_df(spark, enumerate([*cases, *clean_texts])), model
    ).collect()
    assert [row.redacted for row in result] == [*cases.values(), *clean_texts]


def test_held_out_precision_and_recall(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=1).collect()
    predictions = find_personal_data(
        create_corpus_df(spark, enumerate(row.text for row in examples)), model
    ).collect()
    true_spans, predicted_spans = (
        {(n, *span[:3]) for n, row in enumerate(rows) for span in row.spans}
        for rows in (examples, predictions)
    )
    model_spans = {
        (n, *span[:3])
        for n, row in enumerate(predictions)
        for span in row.spans
        if not span.base
    }
    assert len(true_spans & predicted_spans) >= 0.97 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.97 * len(model_spans)


def test_boosted_trees_learn_interaction_and_match_sql_predictions(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 3) != (features[:, 1] > 6)
    trees = fit_boosted_trees(features[:400], labels[:400], count=15)
    assert ((trees.probabilities(features[400:]) > 0.5) == labels[400:]).all()
    predictions_df = create_df(
        spark, "f array<int>", [(row,) for row in features.tolist()]
    ).selectExpr(trees.probability_sql("f"))
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        trees.probabilities(features)
    )


def test_empty_corpus(spark, model):
    assert find_personal_data(create_corpus_df(spark, []), model).collect() == []
