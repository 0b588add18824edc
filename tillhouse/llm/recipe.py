"""Shared settings for the predefined corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.documents import read_corpus_table
from tillhouse.llm.mixing import Mixture
from tillhouse.llm.quality_classifier import KnnClassifier, fit_knn_classifier
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.scratch import scratch_path

# Hold out 20% of the labels from training so the classifier can be evaluated.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 <=> 0"
MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, epochs=3.0)
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def train_quality_model(spark: SparkSession, data_dir: str) -> KnnClassifier:
    """Train the classifier on the documents and `quality` labels in `data_dir`, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return fit_knn_classifier(
        read_corpus_table(spark, data_dir),
        train_labels.selectExpr("doc_id", "quality AS label"),
    )


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a corpus's token files and read back each document's `doc_id`, `start`, `n_tokens` and `ids_crc32`.

    `path` defaults to a scratch directory, and `tokenizer_dir` to the TOKENIZER_DIR environment variable.
    """
    path = path or scratch_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        EOS_TOKEN_ID,
    )
    tokens = read_tokens(docs.sparkSession, path)
    return tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
