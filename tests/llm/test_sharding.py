import random
import zlib
from collections import defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import assert_same_rows, create_df
from tillhouse.llm.sharding import assign_shards, write_shards


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_with_skewed_source_and_many_duplicates(
    spark, like_a_cluster
):
    texts = [
        (
            generate_text(0, 30)
            if n % 3 == 0
            else generate_text(n, random.Random(n).randint(1, 50))
        )
        for n in range(600)
    ]
    docs = create_corpus_df(
        spark,
        [
            (n, text, "hot" if n % 2 else f"source {n % 7}")
            for n, text in enumerate(texts)
        ],
    )
    sizes = [len(text.encode()) + 1 for text in texts]
    shards = group_by_shard(
        assign_shards(
            docs, ["source", "n_chars"], target_bytes=sum(sizes) // 5 + 1
        ).collect()
    )
    assert sorted(shards) == list(range(5))
    for rows in shards.values():
        assert abs(sum(row.size for row in rows) - sum(sizes) / 5) <= max(sizes)
        assert [row.slot for row in sorted(rows, key=lambda row: row.doc_id)] == list(
            range(len(rows))
        )


def test_grid_is_partitioned_into_quadrants(spark):
    points = [(8 * x + y, f"{x}{y}", x, 1000.0 * y) for x in range(8) for y in range(8)]
    assignments_df = assign_shards(
        create_df(spark, "doc_id long, text string, x int, y double", points),
        ["x", "y"],
        shards=4,
    )
    assert dict(assignments_df.select("doc_id", "shard").collect()) == {
        doc_id: 2 * (x >= 4) + (y >= 4000) for doc_id, _, x, y in points
    }


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    docs = create_corpus_df(spark, EDGE_CASE_ROWS)
    assignments_df = assign_shards(docs, ["lang", "source", "n_chars"], shards=2)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows(assignments_df.select("doc_id", "size", "text_crc32"), expected)
    write_shards(docs, assignments_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written_df.select("row.*"), docs)
    for rows in group_by_shard(written_df.collect()).values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))


def test_empty_corpus(spark):
    assert (
        assign_shards(create_corpus_df(spark, []), ["source"], shards=2).collect() == []
    )


def test_requires_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_corpus_df(spark, []), ["source"])
