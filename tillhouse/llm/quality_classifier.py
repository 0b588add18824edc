"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a bag of terms: hashed words, character trigram shapes, repeat distances of words and
word trigrams, and length. A truncated singular value decomposition of the labelled term matrix gives the latent
space. The labelled vectors are broadcast, and documents are compared with all of them in blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Ragged,
    iter_chunk_bounds,
    combine_hashes,
    map_texts,
    matrix_to_list_array,
    share,
    hash_words,
)
from tillhouse.llm.documents import TEXT_BYTES_SQL

MIN_QUALITY_SCORE = 0.3

# Byte classes used for shape features. All other bytes, including non-ASCII ones, are treated as letters.
_SHAPE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_SHAPES = 512
_NUM_WORD_BUCKETS = 256
_NUM_LOG_BUCKETS = 16
_NUM_TERMS = _NUM_SHAPES + _NUM_WORD_BUCKETS + 3 * _NUM_LOG_BUCKETS

_SLICE_BYTES = 1 << 19
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted k-NN classifier, holding the latent space and the training examples as unit vectors in it."""

    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: Ragged) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's k nearest neighbours, including ties at rank k."""
        if not len(self.labels):
            return np.full(len(texts.sizes()), 0.5)
        cosines = (
            _normalize_rows((compute_term_vectors(texts) - self.centre) @ self.axes)
            @ self.examples.T
        )
        kth = max(len(self.labels) - self.neighbours, 0)
        is_neighbour = cosines >= np.maximum(
            np.partition(cosines, kth, axis=1)[:, kth, None], 1e-6
        )
        text_idx, example_idx = np.nonzero(is_neighbour)
        weights = cosines[text_idx, example_idx].astype(np.float64)
        votes, totals = (
            np.bincount(text_idx, values, len(cosines))
            for values in (weights * self.labels[example_idx], weights)
        )
        return np.divide(
            votes,
            totals,
            out=np.full(len(cosines), self.labels.mean()),
            where=totals > 0,
        )

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column expression that scores the `text` column from 0 to 1."""
        broadcast_model = share(spark, self)

        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            blocks = [
                column[start : min(start + _BLOCK_ROWS, chunk_end)]
                for chunk_start, chunk_end in iter_chunk_bounds(
                    Ragged.of_bytes(column).offsets, _SLICE_BYTES
                )
                for start in range(chunk_start, chunk_end, _BLOCK_ROWS)
            ]
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.scores(Ragged.of_bytes(block))
                        for block in blocks
                    ]
                )
            )

        return score(F.expr(TEXT_BYTES_SQL))


def fit_knn_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 48,
    max_neighbours: int = 15,
) -> KnnClassifier:
    """Fit a classifier on the documents listed in `labels` (`doc_id`, `label` 0 or 1), using only text features.

    At most `max_examples` documents are sampled, by id hash. This bounds the single task that decomposes the term
    matrix; only its result is collected to the driver. Null ids and labels are ignored. For duplicate ids, the
    labels are averaged and one text is used. With no training examples, every score is 0.5.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("avg(double(label)) AS label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_BYTES_SQL} AS text"
    ).join(F.broadcast(sampled_labels), "doc_id")
    vectors = map_texts(
        texts, _vectorize_batch, "doc_id long, label double, terms array<float>"
    )
    training_set = (
        vectors.groupBy("doc_id", "label")
        .agg(F.expr("min(terms) AS terms"))
        .repartition(1)
    )
    fitted = training_set.mapInArrow(
        partial(_fit_latent_space, dimensions), "name string, numbers binary"
    )
    buffers = dict(fitted.collect())

    def decode_array(name: str, dtype: type = np.float32) -> np.ndarray:
        return np.frombuffer(buffers.get(name, b""), dtype)

    axes, examples = (
        decode_array(name).reshape(-1, min(dimensions, _NUM_TERMS))
        for name in ("axes", "examples")
    )
    # Reduce k for small training sets, where the majority class would otherwise outvote a rare one.
    num_neighbours = min(max_neighbours, max(1, round(len(examples) ** 0.5 / 4)))
    return KnnClassifier(
        decode_array("centre"),
        axes,
        examples,
        decode_array("labels", np.float64),
        num_neighbours,
    )


def score_quality(docs: DataFrame, model: KnnClassifier) -> DataFrame:
    """Return `doc_id` and the `score` of the full text for each input row. Null text is scored as empty.

    Ids do not affect the score, so null and duplicate ids are passed through.
    """
    return docs.select("doc_id", model.score_column(docs.sparkSession).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: KnnClassifier, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged. Requires no shuffle."""
    return docs.filter(model.score_column(docs.sparkSession) >= min_score)


def compute_term_vectors(texts: Ragged) -> np.ndarray:
    """Return one vector per text: the weighted square roots of relative term frequencies in each feature group."""
    num_texts = len(texts.sizes())
    words = hash_words(texts)
    text_idx, hashes = words.owners(), words.values
    same_text = text_idx[2:] == text_idx[:-2]
    trigrams = combine_hashes([hashes[:-2], hashes[1:-1], hashes[2:]])[same_text]
    trigram_text_idx = text_idx[2:][same_text]

    def encode_terms(
        row_idx: np.ndarray, term_idx: np.ndarray, width: int, weight: float
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * width + term_idx, minlength=num_texts * width
        ).reshape(num_texts, width)
        return weight * np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )

    feature_groups = (
        encode_terms(texts.owners(), _compute_byte_shapes(texts), _NUM_SHAPES, 1),
        encode_terms(
            text_idx,
            (hashes % _NUM_WORD_BUCKETS).view(np.int64),
            _NUM_WORD_BUCKETS,
            0.5,
        ),
        encode_terms(
            text_idx,
            _log2_bucket(_distance_to_previous(hashes, text_idx)),
            _NUM_LOG_BUCKETS,
            0.5,
        ),
        encode_terms(
            trigram_text_idx,
            _log2_bucket(_distance_to_previous(trigrams, trigram_text_idx)),
            _NUM_LOG_BUCKETS,
            1,
        ),
        encode_terms(
            np.arange(num_texts), _log2_bucket(words.sizes()), _NUM_LOG_BUCKETS, 0.1
        ),
    )
    return np.hstack(feature_groups, dtype=np.float32)


def _vectorize_batch(batch: pa.RecordBatch, texts: Ragged) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "label": batch["label"],
        "terms": matrix_to_list_array(compute_term_vectors(texts)),
    }


def _fit_latent_space(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit a truncated SVD on the term vectors and emit each model array as a `name` and its bytes (`numbers`)."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("doc_id")
    terms = table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_TERMS)
    centre = terms.sum(axis=0) / len(terms)
    centred = terms - centre
    # The eigenvectors of the Gram matrix are the right singular vectors, in ascending order of singular value.
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -dimensions:].copy()
    examples = _normalize_rows(centred @ axes)
    labels = table["label"].to_numpy()
    arrays = {"centre": centre, "axes": axes, "examples": examples, "labels": labels}
    yield pa.record_batch(
        {
            "name": list(arrays),
            "numbers": [array.tobytes() for array in arrays.values()],
        }
    )


def _compute_byte_shapes(texts: Ragged) -> np.ndarray:
    """Encode each byte's class together with the classes of the two preceding bytes in the same text."""
    class_lookup = np.zeros(256, np.uint16)
    for class_id, members in enumerate(_SHAPE_CLASSES, 1):
        class_lookup[list(members)] = class_id
    shapes = classes = class_lookup[texts.values]
    for _ in range(2):
        previous_shapes = np.concatenate((np.zeros(1, np.uint16), shapes))
        previous_shapes[texts.offsets] = 0
        shapes = previous_shapes[:-1] << 3 | classes
    return shapes


def _distance_to_previous(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in the same text, or 0 if there is none."""
    order = np.argsort(hashes, kind="stable")
    curr, prev = order[1:], order[:-1]
    distances = np.zeros(len(hashes), np.int64)
    distances[curr] = (curr - prev) * (
        (hashes[curr] == hashes[prev]) & (text_idx[curr] == text_idx[prev])
    )
    return distances


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], _NUM_LOG_BUCKETS - 1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
