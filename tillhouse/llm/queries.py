"""Predefined corpus queries. Each applies one operator to the full `documents` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import recipe
from tillhouse.llm.decontamination import build_contamination_report
from tillhouse.llm.documents import read_corpus_table
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import build_mixing_plan
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.personal_data import find_personal_data, fit_span_model
from tillhouse.llm.quality_classifier import MIN_QUALITY_SCORE, score_quality
from tillhouse.llm.quality_rules import BASE_POLICY, apply_policy, write_quality_metrics
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.span_candidates import KINDS
from tillhouse.llm.span_examples import generate_synthetic_examples
from tillhouse.scratch import scratch_path

NUM_SHARDS = 16


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the k-NN quality classifier and flag those held out from training."""
    scores = score_quality(
        read_corpus_table(spark, data_dir), recipe.train_quality_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id",
        f"{recipe.HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document quotes, allowing for small edits."""
    return build_contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a 5:2:1 mixture of the sources."""
    plan = build_mixing_plan(read_corpus_table(spark, data_dir), recipe.MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each document's quality metrics once, then apply the base and prose policies."""
    metrics = write_quality_metrics(
        read_corpus_table(spark, data_dir), scratch_path(spark, "ledger")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_policy(metrics).select(
        "doc_id",
        *metric_columns,
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and read back each document's offset, length and checksum."""
    return recipe.export_tokens(read_corpus_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data (PII) spans, with counts and a digest of the strict-format spans."""

    def filter_by_kind(spans_sql: str, kind: str) -> str:
        return f"filter({spans_sql}, it -> it.kind = '{kind}')"

    def format_spans(spans_sql: str) -> str:
        by_kind = (
            f"concat({', '.join(filter_by_kind(spans_sql, kind) for kind in KINDS)})"
        )
        return f"concat_ws(',', transform({by_kind}, it -> concat_ws(':', it.kind, it.start, it.end)))"

    detections = find_personal_data(
        read_corpus_table(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    return detections.withColumn(
        "base", F.expr("filter(spans, it -> it.base)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_by_kind('base', kind)})) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus, and hash each remaining text."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, by language, source and length."""
    dimensions = ["lang", "source", F.log1p("n_chars")]
    return assign_shards(
        read_corpus_table(spark, data_dir), dimensions, NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles overlap by 75% or more, and keep the first of each group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))
