import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import create_df
from tillhouse.llm.batches import Ragged
from tillhouse.llm.documents import read_corpus_table
from tillhouse.llm.quality_classifier import (
    drop_low_quality,
    fit_knn_classifier,
    score_quality,
    compute_term_vectors,
)
from tillhouse.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed):
    return (
        generate_text(seed, 80).replace(" ", "### ")
        if seed % 2
        else f"{generate_text(seed, 3)} " * 40
    )


def vectorize_texts(*texts):
    return compute_term_vectors(
        Ragged.of_bytes(pa.array([(text or "").encode() for text in texts]))
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id < 30
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id >= 30)) for doc_id in range(120)]
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9007, 1),
        (9007, 1),
        (9008, 1),
        (123456, 0),
    ]
    return fit_knn_classifier(
        create_corpus_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_model_has_one_example_per_labelled_doc_id(model):
    assert len(model.labels) == 122


def test_scores_match_weighted_knn_vote(spark, model):
    rows = [
        (
            500 + noise_level,
            generate_text(noise_level, 80 - noise_level)
            + generate_low_quality_text(1)[: 8 * noise_level],
        )
        for noise_level in range(0, 80, 4)
    ] + EDGE_CASE_ROWS
    result = score_quality(create_corpus_df(spark, rows), model).collect()
    assert [row.doc_id for row in result] == [row[0] for row in rows]
    for (_, text, *_), row in zip(rows, result):
        vector = (vectorize_texts(text)[0] - model.centre) @ model.axes
        nearest = sorted(
            zip(model.examples @ vector / np.linalg.norm(vector), model.labels)
        )[-model.neighbours :]
        expected = sum(cosine * label for cosine, label in nearest) / sum(
            cosine for cosine, _ in nearest
        )
        assert row.score == pytest.approx(expected, abs=1e-4)


def test_term_vectors_are_independent_of_batching():
    texts = [text for _, text, _ in EDGE_CASE_ROWS]
    assert np.array_equal(
        vectorize_texts(*texts), np.vstack([vectorize_texts(text) for text in texts])
    )


def test_drops_low_quality_documents_and_preserves_columns(spark, model):
    docs = create_corpus_df(
        spark,
        [
            (1, generate_low_quality_text(201)),
            (2, generate_low_quality_text(202)),
            (3, generate_text(203, 300)),
            (4, generate_text(204, 40) + generate_low_quality_text(205) * 30),
        ],
    )
    assert (
        drop_low_quality(docs, model).collect() == docs.filter("doc_id = 3").collect()
    )


def test_max_examples_limits_training_set(spark):
    docs = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(50)]
    )
    assert (
        len(
            fit_knn_classifier(
                docs, docs.selectExpr("doc_id", "1 AS label"), max_examples=7
            ).labels
        )
        == 7
    )


def test_empty_tables(spark, model):
    assert score_quality(create_corpus_df(spark, []), model).collect() == []
    untrained_model = fit_knn_classifier(
        create_corpus_df(spark, EDGE_CASE_ROWS), create_df(spark, LABELS_SCHEMA, [])
    )
    assert {
        row.score
        for row in score_quality(
            create_corpus_df(spark, EDGE_CASE_ROWS), untrained_model
        ).collect()
    } == {0.5}


def test_held_out_recall_per_class(spark, data_root):
    labels = dict(
        read_corpus_table(spark, f"{data_root}/sf0.1", "labels")
        .select("doc_id", "quality")
        .collect()
    )
    scores = quality_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    for label, min_recall in ((1, 0.98), (0, 0.7)):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)
