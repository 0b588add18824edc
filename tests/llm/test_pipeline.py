from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    replace_random_words,
)
from tests.support import create_df
from tillhouse.llm.token_files import read_tokens
from tillhouse.session import session_settings

BENCHMARK_QUESTION = generate_text(900, 30)
CLEAN_ROWS = [(n, generate_text(n, 120), f"source {n % 3}") for n in range(60)]
LOW_QUALITY_ROWS = [
    (100 + n, generate_text(100 + n, 120).replace(" ", "### "), "source 0")
    for n in range(20)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[5][1], "source 1"),
    (201, replace_random_words(CLEAN_ROWS[6][1], 1, 0), "source 1"),
]
CONTAMINATED_ROWS = [
    (300, f"{generate_text(300, 100)} {BENCHMARK_QUESTION}", "source 2")
]


def write_corpus_tables(spark, path, rows):
    labels = (
        [(row[0], 1) for row in CLEAN_ROWS[:40]]
        + [(row[0], 0) for row in LOW_QUALITY_ROWS[:15]]
        + [(None, 1), (9001, None)]
    )
    create_corpus_df(spark, rows).write.parquet(f"{path}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_QUESTION), (None, None)]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input DataFrame of each pipeline stage."""
    captured_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            captured_inputs.append(docs)
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_stages_drop_expected_rows_and_tokenize_remainder(
    spark, tmp_path, stage_inputs
):
    data_dir = write_corpus_tables(
        spark,
        tmp_path,
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS,
    )
    with session_settings(spark, {"spark.tillhouse.tokenFolder": f"{tmp_path}/tokens"}):
        result = corpus_pipeline.run(spark, data_dir)
    assert len({tuple(docs.dtypes) for docs in stage_inputs}) == 1
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in docs.collect()) for docs in stage_inputs
    )
    regular_ids = set(range(1000))
    assert set(raw - filtered) & regular_ids == {row[0] for row in LOW_QUALITY_ROWS}
    assert (
        set(filtered - deduplicated) & regular_ids == {200, 201}
        and deduplicated[9007] == 1
    )
    assert set(deduplicated - decontaminated) == {300}
    assert (
        mixed != decontaminated
        and set(mixed) <= set(decontaminated)
        and all(mixed[n] <= 3 * decontaminated[n] for n in mixed)
    )
    assert Counter(row.doc_id for row in result.collect()) == mixed
    assert read_tokens(spark, f"{tmp_path}/tokens").count() == mixed.total()


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_tables(spark, tmp_path, [])).collect()
        == []
    )
