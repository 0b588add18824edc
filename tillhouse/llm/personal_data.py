"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall patterns generate overlapping candidate spans. Those in a strict, validated format are always accepted.
Boosted trees score the rest by format and context, and they are filtered by a per-kind threshold calibrated on
held-out examples. The trees are compiled to a SQL expression, so a corpus is processed in a single scan with no
Python UDFs or shuffles.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, running
from tillhouse.llm.boosting import BoostedTrees, fit_boosted_trees
from tillhouse.llm.documents import TEXT_SQL
from tillhouse.llm.span_candidates import KINDS, candidates_sql

_KIND_NAMES_SQL = f"array({', '.join(map(repr, KINDS))})"
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> SpanModel:
    """Train on rows of `text` labeled with all ground-truth `spans` (`kind`, `start`, `end`, in code points).

    At most `max_candidates` candidates, sampled by hash, are collected to the driver. Candidates from a third of the
    texts are held out to select the lowest-cost threshold for each kind, where one false negative costs as much as
    `false_negative_cost` false positives.
    """
    matches_label = f"true_span.kind = {_KIND_NAMES_SQL}[kind] AND true_span.start = start AND true_span.end = end"
    candidates = (
        examples.selectExpr(f"{TEXT_SQL} AS text", "spans")
        .selectExpr(
            "xxhash64(text) AS text_hash", "spans", f"inline({candidates_sql()})"
        )
        .filter("NOT base")
        .selectExpr(
            "text_hash",
            "start",
            "features",
            f"coalesce(exists(spans, true_span -> {matches_label}), false)",
            "kind",
        )
    )
    sample = candidates.orderBy(F.xxhash64("text_hash", "start", "features")).take(
        max_candidates
    )
    if not sample:
        raise ValueError("The examples hold no span that needs a decision.")
    hashes, _, features, labels, kinds = map(np.array, zip(*sample))
    held_out = hashes % _CALIBRATION_FOLDS == 0
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    scores, labels, kinds = (
        trees.probabilities(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    thresholds = {
        kind: _find_min_cost_threshold(
            scores[kinds == kind_id], labels[kinds == kind_id], false_negative_cost
        )
        for kind_id, kind in enumerate(KINDS)
    }
    return SpanModel(trees, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id`, the PII `spans` in its full text, and the text `redacted` with tags like <email>.

    Each span has a `kind`, `start` and `end` offsets in code points, a `score` and a `base` flag. Spans are sorted by
    start, longest first. Base spans are always retained; others are dropped if preceding spans fully cover them.
    Overlapping spans are redacted as one. Null text is treated as empty. IDs are passed through, including nulls
    and duplicates.
    """
    thresholds = f"array({', '.join(f'{model.thresholds[kind]}D' for kind in KINDS)})"
    score = f"IF(it.base, 1D, {model.trees.probability_sql('it.features')})"
    sort_key = f"struct(it.start AS start, -it.end AS longest, NOT it.base AS added, -{score} AS best, it.kind AS kind)"
    scored_spans = f"transform({candidates_sql()}, it -> {sort_key})"
    docs_with_spans = docs.selectExpr("doc_id", f"{TEXT_SQL} AS text").withColumn(
        "selected",
        F.expr(
            f"sort_array(filter({scored_spans}, it -> -it.best >= {thresholds}[it.kind]))"
        ),
    )

    bindings = {
        "spans": "selected",
        "reach": running("transform(spans, it -> -it.longest)", "greatest(a, b)"),
    }
    prev_max_end = "coalesce(get(reach, i - 1), 0)"
    kind = f"{_KIND_NAMES_SQL}[it.kind]"
    retained_spans = (
        f"filter(spans, (it, i) -> NOT it.added OR -it.longest > {prev_max_end})"
    )
    span = f"struct({kind} AS kind, it.start AS start, -it.longest AS end, -it.best AS score, NOT it.added AS base)"
    tagged_segment = f"concat(substring(text, {prev_max_end} + 1, it.start - {prev_max_end}), '<', {kind}, '>')"
    segments = f"transform(spans, (it, i) -> IF(it.start < {prev_max_end}, '', {tagged_segment}))"
    trailing_text = "substring(text, coalesce(array_max(reach), 0) + 1)"
    return docs_with_spans.select(
        "doc_id",
        F.expr(let(bindings, f"transform({retained_spans}, it -> {span})")).alias(
            "spans"
        ),
        F.expr(let(bindings, f"concat_ws('', {segments}, {trailing_text})")).alias(
            "redacted"
        ),
    )


def _find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, choosing the middle one if several tie."""
    thresholds = np.arange(1, 100) / 100
    predictions = scores >= thresholds[:, None]
    costs = false_negative_cost * (~predictions & labels).sum(axis=1) + (
        predictions & ~labels
    ).sum(axis=1)
    best_thresholds = thresholds[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
