"""Heuristic quality rules, with results stored in a metrics table so policies can change without rescanning text.

`compute_quality_metrics` measures each text once and sets one bit per failed rule. A policy is a bitmask of the
rules that reject a document. Filter decisions and ablations are bitwise operations on the metrics table.
Everything runs in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let
from tillhouse.llm.documents import TEXT_SQL, WORD_PATTERN

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position determines its bit, so add new rules only at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject a document. Never modify a policy once used; add a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        """Return a predicate that is true when a metrics row fails any of this policy's rules."""
        return F.col("failures").bitwiseAND(self.mask) != 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbol_heavy",
        "odd_word_length",
        "shouting",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, metrics over the full text, and a `failures` bitmask for each input row.

    Null or empty text has 0 for every metric and fails only `too_few_words`. Ids are passed through, including
    nulls and duplicates. A value exactly at a threshold passes. Requires no shuffle.
    """
    tokenized = docs.selectExpr(
        "doc_id",
        f"regexp_extract_all({TEXT_SQL}, r'{WORD_PATTERN}', 0) AS words",
        f"filter(split({TEXT_SQL}, '\\n'), line -> line RLIKE r'{WORD_PATTERN}') AS lines",
    ).selectExpr("*", "concat_ws('', words) AS ink")
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(ink)",
        "n_symbols": "regexp_count(ink, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(ink, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(ink, r'[^\p{L}\p{M}]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
        "n_repeat_words": _repeated_word_count_sql("words"),
    }
    metrics = tokenized.selectExpr(
        "doc_id", *(f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items())
    )
    failures_sql = " | ".join(
        f"IF({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    return metrics.withColumn("failures", F.expr(failures_sql))


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write a corpus's quality metrics to a new Parquet directory and return a DataFrame that reads from it."""
    metrics = compute_quality_metrics(docs)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag, the `policy_version` applied, and the names of the policy's `failed_rules`."""
    failed_rules = [
        F.when(F.col("failures").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": ~policy.rejects(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """Return one row per rule with the effect of toggling only that rule in the policy. Empty input returns no rows.

    `failing` counts the documents that fail the rule. `decided` counts those that fail no other policy rule, and
    `decided_words` totals their words: disabling an `active` rule would keep them, and enabling an inactive one
    would reject them. `implies` is a bitmask of the other rules failed by every failing document, and `overlaps`
    is a bitmask of those failed by at least one.
    """
    failure_counts = metrics.groupBy("failures").agg(
        F.expr("count(*) AS documents"), F.expr("sum(n_words) AS words")
    )
    rule_structs = ", ".join(
        f"struct('{name}' AS rule, {bit}L AS bit)" for name, bit in RULE_BITS.items()
    )
    fails_rule = "failures & bit != 0"
    is_sole_failure = f"failures & ({policy.mask}L | bit) = bit"
    return (
        failure_counts.selectExpr("*", f"inline(array({rule_structs}))")
        .groupBy("rule", F.expr(f"bit & {policy.mask}L != 0").alias("active"))
        .agg(
            F.expr(f"sum(IF({fails_rule}, documents, 0)) AS failing"),
            F.expr(f"sum(IF({is_sole_failure}, documents, 0)) AS decided"),
            F.expr(f"sum(IF({is_sole_failure}, words, 0)) AS decided_words"),
            F.expr(
                f"coalesce(bit_and(failures ^ bit) FILTER (WHERE {fails_rule}), 0) AS implies"
            ),
            F.expr(
                f"coalesce(bit_or(failures ^ bit) FILTER (WHERE {fails_rule}), 0) AS overlaps"
            ),
        )
    )


def _repeated_word_count_sql(words_sql: str) -> str:
    """Build SQL that counts the words covered by a window occurring more than once, compared by 64-bit hash."""
    window_tokens = ", ".join(
        f"tokens[i + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    start_tokens = f"slice(tokens, 1, greatest(size(tokens) - {REPEAT_WINDOW - 1}, 0))"
    window_bindings = {
        "tokens": words_sql,
        "windows": f"transform({start_tokens}, (token, i) -> xxhash64({window_tokens}))",
    }
    has_duplicate = (
        "it.hash <=> get(ordered, i - 1).hash OR it.hash <=> get(ordered, i + 1).hash"
    )
    repeat_bindings = {
        "ordered": "sort_array(transform(windows, (hash, i) -> struct(hash AS hash, i AS start)))",
        "starts": f"sort_array(filter(ordered, (it, i) -> {has_duplicate}).start)",
        "newly_covered": f"transform(starts, (at, i) -> least({REPEAT_WINDOW}, at - get(starts, i - 1)))",
    }
    covered_count = let(
        repeat_bindings, "aggregate(newly_covered, 0, (total, count) -> total + count)"
    )
    return let(
        window_bindings,
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
    )
