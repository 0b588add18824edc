"""Shared definitions for corpus operators: input tables, word tokenization and document keys.

A *corpus* is a DataFrame with `doc_id` and `text`. IDs are expected to be unique, but no operator relies on it. Rows
are identified by a composite *key* of the ID and a hash of the text. Keys sort by ID, nulls last. Rows with the
same key are duplicates of one document. Operators read only the columns they reference, and those that return
full rows pass all other columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_SQL = "coalesce(string(text), '')"
TEXT_BYTES_SQL = f"binary({TEXT_SQL})"

KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def build_key_sql(doc_id: str, text_hash: str) -> str:
    return f"struct({doc_id} IS NULL AS unnamed, bigint({doc_id}) AS doc_id, {text_hash} AS text_hash)"


KEY_SQL = build_key_sql("doc_id", "xxhash64(string(text))")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct alongside its `key`, to avoid column name collisions in later joins."""
    return docs.selectExpr(f"{KEY_SQL} AS key", "struct(*) AS row")
