"""Detect and drop documents that contain exact or near-exact matches of benchmark text.

The benchmark is broadcast and indexed on the workers, so the corpus is only scanned. A benchmark over `block_chars`
characters is split into blocks of that size, with one scan per block, to keep the index size bounded.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Ragged, map_texts, broadcast_factory
from tillhouse.llm.documents import (
    KEY_SQL,
    KEY_TYPE,
    TEXT_BYTES_SQL,
    wrap_rows_with_key,
)
from tillhouse.llm.qgram_search import MatchRule, PassageIndex
from tillhouse.operators.ordering import with_running_values
from tillhouse.scratch import materialize

BLOCK_CHARS = 2_000_000

_MATCH_SCHEMA = f"key {KEY_TYPE}, item_id long, coverage double, edits long"


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per matching pair of document `key` and `item_id` from `benchmark_df` (`item_id`, `text`).

    `coverage` is the fraction of the item's windows that matched, and `edits` is their minimum edit distance.
    """
    texts_df = docs_df.selectExpr(f"{KEY_SQL} AS key", f"{TEXT_BYTES_SQL} AS text")
    match_dfs = []
    for block in _iter_benchmark_blocks(benchmark_df, block_chars):
        index_bc = broadcast_factory(
            docs_df.sparkSession, _build_block_index, block, rule
        )
        match_dfs.append(
            materialize(
                map_texts(texts_df, partial(_match_batch, index_bc), _MATCH_SCHEMA),
                "quotes",
            )
        )
        index_bc.destroy()
    return reduce(DataFrame.union, match_dfs)


def build_contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and their max `coverage` for each input row.

    The full text is searched. Null or empty documents, null or empty items and an empty benchmark produce no
    matches. An item with a null id flags the document but is omitted from `item_ids`. Each row is evaluated on
    its own text, even if its id is null or duplicated.
    """
    doc_matches_df = (
        find_benchmark_matches(docs_df, benchmark_df, rule, block_chars)
        .groupBy("key")
        .agg(
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
            F.expr("max(coverage) AS coverage"),
        )
    )
    return (
        docs_df.selectExpr(f"{KEY_SQL} AS key")
        .join(doc_matches_df, "key", "left")
        .selectExpr(
            "key.doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0) AS coverage",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    contaminated_keys_df = find_benchmark_matches(
        docs_df, benchmark_df, rule, block_chars
    ).select("key")
    return (
        wrap_rows_with_key(docs_df)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_chars: int
) -> Iterator[pa.Table]:
    """Yield one or more blocks of benchmark items, each exceeding `block_chars` characters by at most one item."""
    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", f"{TEXT_BYTES_SQL} AS text"
    )
    size_expr = "length(text) + 1"
    total_size = items_df.agg(F.expr(f"coalesce(sum({size_expr}), 0)")).first()[0]
    if total_size <= block_chars:
        yield items_df.toArrow()
        return
    cumulative_df = with_running_values(
        items_df, [], ["item_id", "text"], totals={"through": size_expr}
    )
    for start in range(0, total_size, block_chars):
        yield cumulative_df.filter(
            F.col("through").between(start + 1, start + block_chars)
        ).toArrow()


def _build_block_index(
    block: pa.Table, rule: MatchRule
) -> tuple[pa.Array, PassageIndex]:
    return block["item_id"].combine_chunks(), PassageIndex(
        block["text"].to_pylist(), rule
    )


def _match_batch(items: Broadcast, batch: pa.RecordBatch, _: Ragged) -> dict:
    item_ids, index = items.value
    doc_idx, window_idx, edits = index.search(batch["text"].to_pylist()).T
    item_idx = index.passage_of[window_idx]
    _, group_starts, match_counts = np.unique(
        doc_idx * len(item_ids) + item_idx, return_index=True, return_counts=True
    )
    return {
        "key": batch["key"].take(doc_idx[group_starts]),
        "item_id": item_ids.take(item_idx[group_starts]),
        "coverage": match_counts / index.window_counts[item_idx[group_starts]],
        "edits": np.minimum.reduceat(edits, group_starts),
    }
