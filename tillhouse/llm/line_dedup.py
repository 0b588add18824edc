"""Exact and fuzzy line deduplication across a corpus, implemented entirely in Spark SQL.

Lines are normalized to their lowercase alphanumeric tokens, joined by spaces. Each normalized line gets a 60-bit
SimHash of its distinct words (Charikar, 2002), which is split into blocks. By the pigeonhole principle, fingerprints
that differ in k bits differ in at most k blocks, so each combination of matching blocks defines a bucket (Manku et
al., 2007). Lines that share a bucket are linked if their edit similarity meets the threshold. This cheaply clusters
large groups of near-identical lines but misses most pairs near the threshold, so a lossless segment filter then finds
all links between groups. Each connected component keeps its first occurrence, as in an all-pairs comparison.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let
from tillhouse.llm.documents import KEY_SQL, KEY_TYPE, TEXT_SQL, build_key_sql
from tillhouse.llm.linking import (
    find_candidate_buckets,
    cluster_similar_nodes,
    merge_similar_groups,
    with_roots,
)
from tillhouse.llm.segment_filter import possible_pairs
from tillhouse.operators.groups import join_group_summary
from tillhouse.scratch import materialize_and_release, releasing_shuffles

# Listing the ASCII letters first avoids a Unicode table lookup for most characters.
_LINE_WORD_PATTERN = r"[a-z\p{IsAlnum}]++"
_LOOK_AHEAD_WORDS = 5
_FINGERPRINT_BITS = 60
# Each 64-bit sum packs the SimHash vote counts for three bits, in lanes wide enough for a million words.
_LANE_BITS = 20
_LANE_MASK = sum(1 << bit for bit in range(0, _FINGERPRINT_BITS, _LANE_BITS))
# Votes are first pre-aggregated within each row, a few words at a time, in 4-bit lanes.
_HASHES_PER_ROW = 12
_NIBBLE_MASK = sum(1 << bit for bit in range(0, _FINGERPRINT_BITS, 4))


@dataclass(frozen=True)
class LineMatchConfig:
    """Normalized lines match if their edit distance is at most `100 - percent` percent of the longer line's length.

    Lines whose fingerprints differ in at most `differing` of the `blocks` are compared first. These two settings
    affect only performance, never the result. More blocks make the buckets more selective.
    """

    percent: int = 85
    blocks: int = 4
    differing: int = 2

    def __post_init__(self) -> None:
        if (
            _FINGERPRINT_BITS % self.blocks
            or not 0 <= self.differing < self.blocks
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Blocks must divide {_FINGERPRINT_BITS}, some must agree, and percent be 1 to 100."
            )

    def bucket_masks(self) -> list[int]:
        block_bits = _FINGERPRINT_BITS // self.blocks
        masks = [
            ((1 << block_bits) - 1) << start
            for start in range(0, _FINGERPRINT_BITS, block_bits)
        ]
        return [
            sum(subset) for subset in combinations(masks, self.blocks - self.differing)
        ]


def remove_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines, returning `doc_id`, `n_lines`, `n_removed` and the remaining `text` per input row.

    Lines are never truncated, and exact matches after normalization are always found. The first occurrence is chosen
    by key and then line number, so null IDs come last. Lines without a letter or digit are always retained. Null text
    stays null, and both null and empty texts have zero lines. Duplicate rows are processed as one document, but each
    produces an output row.
    """
    percent = config.percent
    texts = docs.selectExpr(f"{KEY_SQL} AS key", "string(text) AS text")
    buckets = F.array(
        *(
            F.expr(f"xxhash64({mask}L, fingerprint & {mask}L)")
            for mask in config.bucket_masks()
        )
    )
    distinct_lines = materialize_and_release(
        _fingerprint_lines(texts), "line-forms"
    ).withColumn("buckets", buckets)
    members = find_candidate_buckets(distinct_lines)
    contents = materialize_and_release(
        _fetch_line_contents(texts, distinct_lines), "line-contents"
    )
    candidates = materialize_and_release(
        contents.join(members.hint("shuffle_hash"), "node", "left_semi"), "close-lines"
    )
    with releasing_shuffles(docs.sparkSession):
        roots = cluster_similar_nodes(
            members,
            candidates,
            _is_similar_sql(percent),
            partial(_with_length_bounds, candidates, percent),
        )
        roots = merge_similar_groups(
            roots,
            possible_pairs(with_roots(contents, roots), percent),
            contents,
            _is_similar_sql(percent),
        )
    retained_lines = materialize_and_release(
        _select_retained_lines(distinct_lines, contents, roots), "first-lines"
    )
    return _rebuild_texts(
        texts.join(retained_lines.hint("shuffle_hash"), "key", "left")
    )


def _tokenize_sql(line: str) -> str:
    return f"regexp_extract_all(lower({line}), r'{_LINE_WORD_PATTERN}', 0)"


def _fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return one `node` per distinct normalized line, with its SimHash `fingerprint` and `first` occurrence.

    Lines are treated as equal if their fingerprints and 64-bit digests match, and texts if 96 hash bits match.
    Only the first copy of a text can contain a first occurrence, so duplicate texts are skipped. The deduplication
    shuffle also partitions the rows so that the vote aggregation needs no additional shuffle.
    """
    distinct_texts = texts.groupBy(
        "key.text_hash", F.crc32("text").alias("text_crc32")
    ).agg(F.expr("min(key.doc_id) AS doc_id"), F.expr("any_value(text) AS text"))
    lines = distinct_texts.selectExpr(
        "*", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    line_key_cols = ["doc_id", "text_hash", "text_crc32", "line_no"]
    hash_indices = range(_HASHES_PER_ROW)
    word_hashes = (
        lines.selectExpr(
            *line_key_cols,
            f"transform({_tokenize_sql('line')}, word -> xxhash64(word)) AS hashes",
        )
        .selectExpr("*", "xxhash64(hashes) AS digest")
        .selectExpr(
            *line_key_cols, "digest", "explode(array(array_distinct(hashes))) AS words"
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(0, size(words) - 1, {_HASHES_PER_ROW})) AS at"
        )
        .selectExpr(
            "*",
            *(
                f"IF(at + {i} < size(words), words[at + {i}], 0) AS hash_{i}"
                for i in hash_indices
            ),
        )
    )
    partial_counts = {
        f"tally_{bit}": F.expr(
            " + ".join(
                f"(shiftright(hash_{i}, {bit}) & {_NIBBLE_MASK}L)" for i in hash_indices
            )
        )
        for bit in range(4)
    }
    widened_counts = (
        f"shiftright(tally_{bit % 4}, {bit - bit % 4}) & {15 * _LANE_MASK}L"
        for bit in range(_LANE_BITS)
    )
    votes = (
        word_hashes.withColumns(partial_counts)
        .groupBy(*line_key_cols)
        .agg(
            F.expr(f"sum(least(size(words) - at, {_HASHES_PER_ROW})) AS voters"),
            F.expr("max(digest) AS digest"),
            *(
                F.expr(f"sum({lanes}) AS votes_{bit}")
                for bit, lanes in enumerate(widened_counts)
            ),
        )
    )
    # Adding this bias sets a lane's top bit if and only if more than half of the words voted for that bit.
    bias_sql = f"({1 << _LANE_BITS - 1} - 1 - voters DIV 2) * {_LANE_MASK}L"
    fingerprint_sql = " | ".join(
        f"shiftleft(shiftright(votes_{bit} + head_start, {_LANE_BITS - 1}) & {_LANE_MASK}L, {bit})"
        for bit in range(_LANE_BITS)
    )
    occurrence_sql = f"struct({build_key_sql('doc_id', 'text_hash')} AS key, line_no)"
    return (
        votes.withColumn("head_start", F.expr(bias_sql))
        .groupBy("digest", F.expr(fingerprint_sql).alias("fingerprint"))
        .agg(F.expr(f"min({occurrence_sql}) AS first"))
        .selectExpr("monotonically_increasing_id() AS node", "first", "fingerprint")
    )


def _fetch_line_contents(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, with the normalized `content` of its first occurrence.

    Casting the key to the join key type up front lets deduplication and the join share one shuffle of the texts.
    """
    line_refs = _aggregate_by_document(
        distinct_lines, "collect_list(struct(node, first.line_no)) AS wanted"
    )
    lookup_sql = "transform(wanted, it -> struct(it.node, it.line_no, lines[it.line_no] AS line))"
    return (
        texts.withColumn("key", F.col("key").cast(KEY_TYPE))
        .dropDuplicates(["key"])
        .join(line_refs.hint("shuffle_hash"), "key")
        .select(
            "key", F.inline(F.expr(let({"lines": r"split(text, '\n')"}, lookup_sql)))
        )
        .selectExpr(
            "node",
            "struct(key, line_no) AS first",
            f"concat_ws(' ', {_tokenize_sql('line')}) AS content",
        )
    )


def _select_retained_lines(
    distinct_lines: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the line numbers to retain per document as `firsts`: the earliest occurrence in each group.

    Listing retained lines instead of removed ones avoids a skewed join on lines shared by millions of texts.
    """
    clustered = candidates.select("node", "first").join(
        roots.union(roots.select("root", "root").distinct()), "node"
    )
    earliest = clustered.groupBy("root").agg(F.expr("min(first) AS earliest"))
    duplicates = join_group_summary(clustered, earliest, ["root"]).filter(
        "first != earliest"
    )
    flagged = distinct_lines.selectExpr("first", "false AS preceded").union(
        duplicates.selectExpr("first", "true")
    )
    line_numbers = "collect_list(first.line_no)"
    return _aggregate_by_document(
        flagged,
        f"array_except({line_numbers}, {line_numbers} FILTER (WHERE preceded)) AS firsts",
    )


def _aggregate_by_document(lines: DataFrame, agg_sql: str) -> DataFrame:
    """Aggregate lines by the `key` of their first occurrence. Its scalar fields sort much faster than the struct."""
    grouped = lines.groupBy("first.key.text_hash", "first.key.doc_id").agg(
        F.expr(agg_sql)
    )
    return grouped.withColumn("key", F.expr(build_key_sql("doc_id", "text_hash"))).drop(
        "doc_id", "text_hash"
    )


def _is_similar_sql(percent: int) -> str:
    """Build a SQL predicate that checks whether the edit distance is within the threshold.

    Levenshtein distance takes quadratic time, so lossless shortcuts run first: reject on length difference, strip
    common leading and trailing words, and accept if a greedy alignment of the rest is already within the threshold.
    """

    def common_prefix_length_sql(left: str, right: str) -> str:
        return f"int(array_position(array_append(zip_with({left}, {right}, (x, y) -> x <=> y), false), false)) - 1"

    max_edits = f"int({100 - percent}L * greatest(length(content), length(other_content)) DIV 100)"
    left_text = "concat_ws(' ', one, '')"
    right_text = "concat_ws(' ', other, '')"
    bindings = {
        "these": "split(content, ' ')",
        "those": "split(other_content, ' ')",
        "head": common_prefix_length_sql("these", "those"),
        "tail": f"least({common_prefix_length_sql('reverse(these)', 'reverse(those)')}, size(these) - head, size(those) - head)",
        "one": "slice(these, head + 1, size(these) - head - tail)",
        "other": "slice(those, head + 1, size(those) - head - tail)",
    }
    is_match = f"{_greedy_distance_sql('one', 'other')} <= {max_edits} OR levenshtein({left_text}, {right_text}, {max_edits}) >= 0"
    return f"IF(abs(length(content) - length(other_content)) <= {max_edits}, {let(bindings, is_match)}, false)"


def _greedy_distance_sql(left_words: str, right_words: str) -> str:
    """Build SQL for an upper bound on the edit distance by greedily aligning equal words and replacing the gaps."""
    when_clauses, skipped_length = [], "0"
    for offset in range(_LOOK_AHEAD_WORDS):
        right_word = f"get({right_words}, state.next + {offset})"
        match_fields = f"state.next + {offset + 1} AS next, 0 AS open, state.cost + greatest(state.open, {skipped_length}) AS cost"
        when_clauses.append(f"WHEN {right_word} THEN struct({match_fields})")
        skipped_length += f" + length({right_word}) + 1"
    mismatch_state = "struct(state.next AS next, state.open + length(word) + 1 AS open, state.cost AS cost)"
    remaining_length = f"length(concat_ws(' ', slice({right_words}, state.next + 1, size({right_words})), ''))"
    return f"""aggregate(
        {left_words}, struct(0 AS next, 0 AS open, 0 AS cost),
        (state, word) -> CASE word {" ".join(when_clauses)} ELSE {mismatch_state} END,
        state -> state.cost + greatest(state.open, {remaining_length}))"""


def _with_length_bounds(
    contents: DataFrame, percent: int, members: DataFrame
) -> DataFrame:
    with_lengths = members.join(
        contents.selectExpr("node", "bigint(length(content)) AS size"), "node"
    )
    return with_lengths.selectExpr(
        "*",
        f"({percent} * size + 99) DIV 100 AS smallest",
        f"100 * size DIV {percent} AS largest",
    )


def _rebuild_texts(texts: DataFrame) -> DataFrame:
    first_indices = "coalesce(firsts, array())"
    other_indices = f"array_except(transform(lines, (line, i) -> i), {first_indices})"
    tokenless_indices = (
        f"filter({other_indices}, i -> lines[i] NOT RLIKE r'{_LINE_WORD_PATTERN}')"
    )
    retained_lines = f"transform(sort_array(concat({first_indices}, {tokenless_indices})), i -> lines[i])"
    lines = rf"IF({TEXT_SQL} = '', array(), split(text, '\n'))"
    result_struct = let(
        {"lines": lines}, f"struct(size(lines) AS count, {retained_lines} AS kept)"
    )
    return texts.selectExpr(
        "key.doc_id", "text IS NULL AS missing", f"inline(array({result_struct}))"
    ).selectExpr(
        "doc_id",
        "bigint(count) AS n_lines",
        "bigint(count - size(kept)) AS n_removed",
        r"IF(missing, NULL, concat_ws('\n', kept)) AS text",
    )
