"""Check that models and indexes are built on the executors to keep driver memory usage low."""

import os
import tracemalloc

from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import create_df
from tillhouse.llm.batches import broadcast_factory
from tillhouse.llm.decontamination import find_benchmark_matches
from tillhouse.llm.quality_classifier import fit_knn_classifier


def measure_peak_memory(func):
    """Return the result of `func` and its peak allocation in this process. A warm-up call excludes import overhead."""
    func()
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_fitting_does_not_collect_term_matrix(spark):
    docs = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(4000)]
    )
    model, peak_bytes = measure_peak_memory(
        lambda: fit_knn_classifier(
            docs, docs.selectExpr("doc_id", "doc_id % 2 AS label")
        )
    )
    assert model.labels.tolist() == [0, 1] * 2000
    assert peak_bytes < 4000 * model.centre.nbytes / 2


def test_benchmark_index_is_built_on_executors(spark):
    docs = create_corpus_df(
        spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40))]
    )
    benchmark_df = create_df(
        spark, "item_id long, text string", [(7, generate_text(2, 40))]
    )
    matches_df, peak_bytes = measure_peak_memory(
        lambda: find_benchmark_matches(docs, benchmark_df)
    )
    assert matches_df.select("key.doc_id", "item_id").collect() == [(2, 7)]
    assert peak_bytes < 2_000_000


def test_broadcast_factory_builds_value_in_worker_process(spark):
    broadcast_pid = broadcast_factory(spark, os.getpid)
    assert (
        spark.sparkContext.range(2, numSlices=2)
        .map(lambda _: broadcast_pid.value == os.getpid())
        .collect()
        == [True] * 2
    )
