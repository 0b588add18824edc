"""Mix corpus sources to target weights using balanced sampling.

A source with a sampling rate of 2.4 contributes every document twice, plus a third copy with probability 0.4. With
independent sampling, a few long documents could push the total off target. The cube method uses the same inclusion
probabilities but balances each source's word and document totals. It runs on bounded blocks of a source, pools the
two documents that each block leaves undecided, and repeats until two remain for the whole source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.cube import run_flight_phase, land
from tillhouse.llm.documents import KEY_SQL, TEXT_SQL, WORD_PATTERN, wrap_rows_with_key
from tillhouse.operators.groups import join_group_summary
from tillhouse.operators.ordering import EVERY_ROW, number_rows
from tillhouse.scratch import materialize

_BALANCED_TOTALS = 2


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating `budget` times the corpus word count across sources by weight.

    Each source is capped at `epochs` times its own size, and any excess is redistributed to the others by weight.
    `weights` maps sources to weights, defaulting to 0. A sequence is instead assigned cyclically to the sources in
    code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    epochs: float = 3.0
    seed: int = 0
    block_documents: int = 2048

    def __post_init__(self) -> None:
        if not self.weights or self.block_documents < 2 * _BALANCED_TOTALS:
            raise ValueError(
                "A mixture needs weights, and blocks of at least four documents."
            )


def build_mixing_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the number of `copies` to include for each row of a corpus with a `source` column.

    The other columns are `doc_id`, `source`, `size` in words, `source_size` and the source's `target`. Null and
    empty texts have size 0, null is treated as a regular source, and a source without words contributes nothing.
    Rows with the same ID, text and source are sampled as one unit. Null IDs are allowed, and ties in size are broken
    by key. The plan is deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    return _sample_copy_counts(docs, mixture).selectExpr(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "explode(array_repeat(copies, int(listed))) AS copies",
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as many times as `build_mixing_plan` specifies."""
    copy_counts = (
        _sample_copy_counts(docs, mixture)
        .filter("copies > 0")
        .selectExpr("struct(key, source) AS unit", "copies")
    )
    rows = wrap_rows_with_key(docs).selectExpr(
        "struct(key, string(row.source) AS source) AS unit", "row"
    )
    return rows.join(copy_counts, "unit").selectExpr(
        "inline(array_repeat(row, copies))"
    )


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a `target` word count, given one row per `source` with its `source_size`, without collecting the sources."""
    weighted = _with_weights(sources, mixture.weights).withColumn(
        "most", F.col("source_size") * float(mixture.epochs)
    )
    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("most") <= F.col("weight") * words_per_weight
        num_capped, remaining_budget, uncapped_weight = weighted.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(mixture.budget)
            - F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return weighted.withColumn(
                "target", F.least("most", F.col("weight") * words_per_weight)
            ).drop("weight", "most")
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0))),
            "sources",
        )
    ranked = number_rows(
        sources.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        {"place": EVERY_ROW},
    )
    cyclic_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked.rows.withColumn("weight", cyclic_weight).drop("unnamed", "place")


def _sample_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per distinct `key` and `source`, with its input row count (`listed`) and `copies` per row."""
    word_counts = docs.selectExpr(
        f"{KEY_SQL} AS key",
        "string(source)",
        f"bigint(regexp_count({TEXT_SQL}, r'{WORD_PATTERN}')) AS size",
    )
    units = materialize(
        word_counts.groupBy("key", "source", "size").agg(F.expr("count(*) AS listed")),
        "sizes",
    )
    sources = units.groupBy("source").agg(
        F.expr("sum(size * listed) AS source_size"),
        F.expr(f"ceil(count(*) / {mixture.block_documents}) AS blocks"),
    )
    sources = materialize(compute_source_targets(sources, mixture), "targets")
    sampling_rate = (
        f"least(coalesce(try_divide(target, source_size), 0), {float(mixture.epochs)}D)"
    )
    pending = join_group_summary(units, sources, ["source"]).selectExpr(
        "* EXCEPT (blocks)",
        f"pmod(xxhash64(key, {mixture.seed}), blocks) AS block",
        f"int(floor({sampling_rate})) AS certain",
        f"{sampling_rate} % 1 AS chance",
    )

    resolved = []
    num_blocks = sources.agg(F.max("blocks")).first()[0] or 1
    fan_in = mixture.block_documents // _BALANCED_TOTALS
    while num_blocks > 1:
        balanced = _balance_blocks(
            pending, [mixture.seed, len(resolved)], landing=False
        )
        resolved.append(balanced.filter("chance IN (0, 1)"))
        pending = balanced.filter("chance NOT IN (0, 1)").withColumn(
            "block", F.expr(f"block DIV {fan_in}")
        )
        num_blocks = -(-num_blocks // fan_in)
    resolved.append(
        _balance_blocks(pending, [mixture.seed, len(resolved)], landing=True)
    )
    return reduce(DataFrame.unionByName, resolved).withColumn(
        "copies", F.expr("certain + int(chance)")
    )


def _balance_blocks(units: DataFrame, seed: list[int], landing: bool) -> DataFrame:
    def balance_block(block: pa.Table) -> pa.Table:
        row_counts = block["listed"].to_numpy()
        unit_hashes = block["tag"].to_numpy().view(np.uint64)
        word_counts = block["size"].to_numpy() * row_counts
        order = np.lexsort((unit_hashes, -word_counts))
        balancing_vars = np.column_stack((word_counts, row_counts))[order].astype(
            np.float64
        )
        rng = np.random.default_rng([*seed, int(unit_hashes.min())])
        probabilities = run_flight_phase(
            block["chance"].to_numpy()[order], balancing_vars, rng
        )
        probabilities = (
            land(probabilities, balancing_vars, rng) if landing else probabilities
        )
        return (
            block.take(order)
            .drop_columns(["chance", "tag"])
            .append_column("chance", pa.array(probabilities))
        )

    hashed_units = units.withColumn("tag", F.xxhash64("key", "source"))
    return materialize(
        hashed_units.groupBy("source", "block").applyInArrow(
            balance_block, units.schema
        ),
        "chances",
    )
