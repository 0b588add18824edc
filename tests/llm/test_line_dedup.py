import random
import re
import time
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    replace_random_words,
)
from tests.llm.groups import find_component_roots
from tests.support import assert_same_rows, create_df
from tillhouse.llm import segment_filter
from tillhouse.llm.documents import KEY_SQL
from tillhouse.llm.line_dedup import (
    _fetch_line_contents,
    _fingerprint_lines,
    _is_similar_sql,
    remove_repeated_lines,
)
from tillhouse.scratch import materialize

LONG_LINE = generate_text(1, 120, per_line=120)
ROWS = [
    (1, f"Accept all cookies\n\n{generate_text(2, 40)}\n---\naccept ALL cookies!\n"),
    (2, f"---\n  Accept, all cookies.\r\n{LONG_LINE}"),
    *(
        (
            10 + n,
            f"{generate_text(10 + n, 20)}\n{replace_random_words(LONG_LINE, 1, n)}",
        )
        for n in range(20)
    ),
    # Reordering the words gives the same fingerprint, but the lines are not similar.
    *(
        (40 + n, " ".join(sorted(LONG_LINE.split(), reverse=n % 2)[n // 2 :]))
        for n in range(6)
    ),
    (None, "accept all cookies"),
    *[(50, f"{generate_text(2, 20)}\n{generate_text(50, 20)}")] * 3,
    *EDGE_CASE_ROWS,
]


def normalize_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    columns = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    costs = columns
    for row, char in enumerate(left, 1):
        partial_costs = np.concatenate(
            ([row], np.minimum(costs[:-1] + (right_chars != char), costs[1:] + 1))
        )
        costs = np.minimum.accumulate(partial_costs - columns) + columns
    return costs[-1]


@cache
def trigrams(form):
    return {form[start : start + 3] for start in range(len(form) - 2)}


def similar(pair, percent=85):
    """Check edit similarity, pruning most pairs first: an edit changes at most 3 trigrams and the length by at most 1."""
    min_length, max_length = sorted(map(len, pair))
    max_edits = (100 - percent) * max_length // 100
    if (
        max_length - min_length > max_edits
        or len(trigrams(pair[0]) - trigrams(pair[1])) > 3 * max_edits
    ):
        return False
    return edit_distance(*pair) <= max_edits


def add_typos(line, num_edits, edit_template):
    """Return a copy of the line with synthetic typos, evenly spaced to affect as many words as possible."""
    positions = {(2 * i + 1) * len(line) // (2 * num_edits) for i in range(num_edits)}
    return "".join(
        edit_template.format(char) if pos in positions else char
        for pos, char in enumerate(line)
    )


def brute_force_dedup(rows):
    documents = sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )
    normalized_lines = {
        normalize_line(line)
        for _, text in documents
        for line in (text or "").split("\n")
    } - {""}
    root_by_line = find_component_roots(
        normalized_lines,
        list(filter(similar, combinations(sorted(normalized_lines), 2))),
    )
    seen, results = set(), {}
    for doc_id, text in documents:
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            root = root_by_line.get(normalize_line(line))
            if root is None or root not in seen:
                retained_lines.append(line)
            seen.add(root)
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return [results[row[:2]] for row in rows]


@pytest.fixture(scope="module")
def result(spark):
    return remove_repeated_lines(create_corpus_df(spark, ROWS)).collect()


def test_line_dedup_matches_brute_force(result):
    assert_same_rows(result, brute_force_dedup(ROWS))


def test_keeps_first_occurrences_and_lines_without_words(result):
    texts = {row.doc_id: row.text for row in result}
    assert texts[1] == f"Accept all cookies\n\n{generate_text(2, 40)}\n---\n"
    assert texts[2] == f"---\n{LONG_LINE}"
    assert texts[40] and texts[41]


def test_removes_most_near_duplicate_lines(result):
    assert sum(row.n_removed for row in result if row.doc_id in range(10, 30)) > 10


def test_removes_lines_with_scattered_typos_up_to_edit_threshold(spark):
    rows = []
    for seed, num_words in enumerate([2, 3, 5, 10, 20, 40, 100]):
        line = normalize_line(generate_text(200 + seed, num_words, per_line=num_words))
        max_edits = 15 * len(line) // 100
        variants = [
            add_typos(line, max_edits, template) for template in ("7", "", "{}8")
        ] + [add_typos(line, max_edits + 1, "9")]
        rows += [(10 * seed + n, text) for n, text in enumerate([line, *variants])]
    result = remove_repeated_lines(create_corpus_df(spark, rows)).collect()
    assert_same_rows(result, brute_force_dedup(rows))
    assert {row.n_removed for row in result if row.doc_id % 10 == 1} == {1}
    assert {row.n_removed for row in result if row.doc_id % 10 == 4} == {0}


@pytest.mark.parametrize("percent", [50, 85, 97])
def test_segment_filter_has_no_false_negatives(
    spark, like_a_cluster, monkeypatch, percent
):
    monkeypatch.setattr(segment_filter, "_TILE_CHARACTERS", 500)
    rng, lines = random.Random(percent), set()
    for size in [*range(1, 30), 40, 47, 60, 100, 140, 300, 900]:
        line, max_edits = (
            "".join(rng.choices("abcdé語𠀀", k=size)),
            (100 - percent) * size // 100,
        )
        lines |= {
            line,
            line[max_edits:],
            line[: size - max_edits],
            "x" * (max_edits // 2) + line[: size - max_edits // 2],
        }
        lines |= {add_typos(line, max_edits, template) for template in ("x", "", "{}x")}
    lines = sorted(lines)
    lines_df = create_df(
        spark,
        "node long, root long, content string",
        [(n, n, line) for n, line in enumerate(lines)],
    )
    pairs = segment_filter.possible_pairs(lines_df, percent).collect()
    candidates = {(lines[min(row[:2])], lines[max(row[:2])]) for row in pairs}
    assert (
        candidates
        >= {pair for pair in combinations(lines, 2) if similar(pair, percent)}
        != set()
    )


def test_batching_preserves_pairs_and_bounds_shuffle_size(spark, monkeypatch):
    rng = random.Random(0)
    lines = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(100)]
    lines += [add_typos(line, 9, "x") for line in lines]
    lines_df = create_df(
        spark,
        "node long, root long, content string",
        [(n, n, line) for n, line in enumerate(lines)],
    )
    # Tiling determines which segments are rarest, so both runs use the same tiles.
    monkeypatch.setattr(segment_filter, "_TILE_CHARACTERS", 1400)
    monkeypatch.setattr(segment_filter, "_TILES_PER_PARTY", 100)
    single_batch_pairs = segment_filter.possible_pairs(lines_df, 85).collect()
    assert {row[:2] for row in single_batch_pairs} >= {(n, n + 100) for n in range(100)}

    original_pieces = segment_filter._pieces
    shuffle_row_counts = []

    def pieces_spy(rows, step):
        shuffle_row_counts.append(rows.count())
        return original_pieces(rows, step)

    monkeypatch.setattr(segment_filter, "_pieces", pieces_spy)
    monkeypatch.setattr(segment_filter, "_TILES_PER_PARTY", 8)
    monkeypatch.setattr(segment_filter, "_LEAST_WAVE_CHARACTERS", 36_000)
    assert_same_rows(segment_filter.possible_pairs(lines_df, 85), single_batch_pairs)
    assert max(shuffle_row_counts) <= 3 * len(lines) < sum(shuffle_row_counts)


@pytest.mark.parametrize("percent", [70, 85, 95])
def test_finds_all_randomly_edited_pairs_across_components(spark, percent):
    rng, rows = random.Random(percent), []
    for n in range(600):
        # Pair each line with a copy containing synthetic typos.
        line = rng.choices("abcdefghijklmnopqrstuvwxyzé語𠀀", k=rng.randint(20, 160))
        edited = list(line)
        for _ in range((100 - percent) * len(line) // 100):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([[], ["7"], ["8", edited[pos]]])
        rows += [
            (n, n if n % 2 else 0, "".join(line)),
            (1000 + n, 1000 + n if n % 3 else 1000, "".join(edited)),
        ]
    pairs = segment_filter.possible_pairs(
        create_df(spark, "node long, root long, content string", rows), percent
    ).collect()
    root_by_node = {node: root for node, root, _ in rows}
    assert {tuple(sorted(row[:2])) for row in pairs} >= {
        (n, 1000 + n) for n in range(600)
    }
    assert all(root_by_node[row.node] != root_by_node[row.other] for row in pairs)


def test_prunes_pairs_sharing_only_scattered_segments(spark):
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(5000)]
    lines = [
        "".join(f"word{n:02}" + "".join(rng.choices(alphabet, k=6)) for n in range(30))
        for _ in range(100)
    ]
    lines.append(add_typos(lines[0], 54, "x"))
    lines_df = create_df(
        spark,
        "node long, root long, content string",
        [(n, n, line) for n, line in enumerate(lines)],
    )
    assert [
        row[:2] for row in segment_filter.possible_pairs(lines_df, 85).collect()
    ] == [(0, 100)]


def test_lines_probe_only_tiles_with_possible_matches(spark, monkeypatch):
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(5000)]
    lines = [
        "".join(rng.choices(alphabet, k=size))
        for size in range(128, 148)
        for _ in range(5)
    ]
    lines += [add_typos(line, 19, "x") for line in lines]
    lines_df = create_df(
        spark,
        "node long, root long, content string",
        [(n, n, line) for n, line in enumerate(lines)],
    )
    original_pairs = segment_filter._pairs
    probe_counts = []

    def pairs_spy(build_df, probe_df):
        probe_counts.append(probe_df.count())
        return original_pairs(build_df, probe_df)

    monkeypatch.setattr(segment_filter, "_pairs", pairs_spy)
    monkeypatch.setattr(segment_filter, "_TILE_CHARACTERS", sum(map(len, lines)) // 10)
    monkeypatch.setattr(segment_filter, "_LEAST_WAVE_CHARACTERS", 80_000)
    candidates_df = segment_filter.possible_pairs(lines_df, 85).select("node", "other")
    assert_same_rows(candidates_df, [(n, n + 100) for n in range(100)])
    assert sum(probe_counts) <= 7 * len(lines)


def test_prunes_pairs_whose_shared_substring_is_shifted_too_far(spark):
    alphabet = "".join(chr(0x4E00 + n) for n in range(2000))
    shared, (a, b, c, d) = alphabet[:60], (
        alphabet[start : start + 360] for start in range(400, 2000, 400)
    )
    lines = [
        shared + a,
        b[:30] + shared + b[30:],
        c + shared,
        d[30:] + shared + d[:30],
        alphabet[100:160] + a,
    ]
    lines_df = create_df(
        spark,
        "node long, root long, content string",
        [(n, n, line) for n, line in enumerate(lines)],
    )
    assert [
        row[:2] for row in segment_filter.possible_pairs(lines_df, 85).collect()
    ] == [(0, 4)]


@pytest.mark.parametrize("percent", [70, 85, 95])
def test_finds_all_pairs_when_edits_cause_maximum_shift(spark, percent):
    rng = random.Random(percent)
    alphabet = [chr(0x4E00 + n) for n in range(5000)]
    rows = []
    for n in range(1000):
        # Add evenly spaced synthetic typos to a copy of each line, using one edit type per end.
        line = rng.choices(alphabet, k=rng.randint(20, 500))
        edited = list(line)
        max_edits = (100 - percent) * len(line) // 100
        step = rng.choice([1, len(line) // (max_edits + 4)])
        leading_edits = rng.randint(0, max_edits)
        for positions in range(0, leading_edits * step, step), range(
            -1, (leading_edits - max_edits) * step - 1, -step
        ):
            template = rng.choice(["", "x{}", "{}x"])
            for pos in positions:
                edited[pos] = template.format(line[pos])
        rows += [(n, n, "".join(line)), (1000 + n, 1000 + n, "".join(edited))]
    pairs = segment_filter.possible_pairs(
        create_df(spark, "node long, root long, content string", rows), percent
    ).collect()
    assert {tuple(sorted(row[:2])) for row in pairs} >= {
        (n, 1000 + n) for n in range(1000)
    }


def test_fetch_line_contents_shuffles_text_once(spark, like_a_cluster):
    texts_df = materialize(create_corpus_df(spark, ROWS), "documents").selectExpr(
        f"{KEY_SQL} AS key", "text"
    )
    fingerprints_df = materialize(_fingerprint_lines(texts_df), "forms")
    contents_df = _fetch_line_contents(texts_df, fingerprints_df)
    plan = spark._jvm.PythonSQLUtils.explainString(
        contents_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if not re.search("buf#|wanted#", columns)
            ]
        )
        == 1
    )
    assert contents_df.count() == fingerprints_df.count()


def test_cleans_up_completed_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    remove_repeated_lines(create_corpus_df(spark, ROWS))
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files


def test_optimized_similarity_sql_matches_reference(spark):
    rng, pairs = random.Random(0), []
    for _ in range(1500):
        words = rng.choices(["a", "ab", "bé", "abba"], k=rng.randint(1, 40))
        edited = [
            token
            for word in words
            for token in rng.choices([[word], [], ["b"], [word, "a"]], [20, 1, 1, 1])[0]
        ]
        pairs.append((" ".join(words), " ".join(edited or words)))
    actual = (
        create_df(spark, "content string, other_content string", pairs)
        .selectExpr(_is_similar_sql(85))
        .collect()
    )
    assert [row[0] for row in actual] == list(map(similar, pairs))


def test_line_from_heavily_duplicated_row_is_removed_from_other_documents(spark):
    line = generate_text(7, 400, per_line=400)
    duplicates_df = spark.range(25_000).selectExpr("1L AS doc_id", f"'{line}' AS text")
    overlapping_text = f"{line}\nits own line\n{line} {line.split()[0]}"
    docs = duplicates_df.union(
        create_df(spark, "doc_id long, text string", [(2, overlapping_text)])
    )
    counts_df = remove_repeated_lines(docs).groupBy("doc_id", "text").count()
    assert_same_rows(counts_df, [(1, line, 25_000), (2, "its own line", 1)])


def test_identical_texts_keep_lines_with_words_only_for_lowest_id(spark):
    text = f"{generate_text(3, 20)}\n---\n{generate_text(4, 20)}"
    null_id_text = generate_text(5, 20)
    rows = [(None, text), (7, text), (-2, text), (3, text), (None, null_id_text)]
    expected = [(None, "---"), (7, "---"), (-2, text), (3, "---"), (None, null_id_text)]
    assert_same_rows(
        remove_repeated_lines(create_corpus_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_empty_corpus(spark):
    assert remove_repeated_lines(create_corpus_df(spark, [])).collect() == []
