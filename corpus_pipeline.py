"""Turn raw documents into a packed token stream: filter by quality, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the data directory containing `documents`, `labels`
and `benchmark`. All stages but the last preserve the input columns and their values, including extra columns.
Null text is treated as empty, other nulls are treated as ordinary values, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import recipe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import read_corpus_table
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality_classifier import drop_low_quality
from tillhouse.scratch import scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on the labeled documents. Duplicate rows get the same result."""
    return drop_low_quality(docs, recipe.train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each group of duplicate rows, identical texts and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that quote an item in the `benchmark` table. Duplicate rows get the same result."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to reach the target source weights. Copies keep the original ID."""
    return mix_sources(docs, recipe.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs for each row, including duplicates, and return its position, length and checksum as read back."""
    return recipe.export_tokens(
        docs, spark.conf.get("spark.tillhouse.tokenFolder", None)
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and read by the next stage.

    The token files are retained if `spark.tillhouse.tokenFolder` is set to a new directory.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
