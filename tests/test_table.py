from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, create_df
from tillhouse.scratch import materialize, scratch_scope, get_shared_root
from tillhouse.session import run_concurrently
from tillhouse.sources import table as table_module
from tillhouse.sources.table import PendingWrite, Table, WriteId, write_in_order

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def test_reads_are_snapshot_isolated(table, rows):
    assert table.read().collect() == []
    snapshot = (
        table.write(rows((1, "a")), "append").write(rows((2, "")), "append").read()
    )
    table.write(snapshot.filter("id = 2"), "overwrite")
    assert_same_rows(table.read(), [(2, "")])
    assert_same_rows(snapshot, [(1, "a"), (2, "")])
    assert len(table.unused_folders()) == 2


def test_writes_with_same_write_id_are_idempotent(table, rows):
    for write_id in (
        WriteId("stream", 0),
        WriteId("stream", 1),
        WriteId("stream", 1),
        WriteId("other", 0),
    ):
        table.write(rows((write_id.batch, write_id.writer)), "append", write_id)
    assert_same_rows(table.read(), [(0, "stream"), (1, "stream"), (0, "other")])


def test_failed_multi_table_write_commits_nothing_and_leaves_no_files(
    spark, tmp_path, table, rows
):
    other_table = Table(spark, str(tmp_path / "other"), SCHEMA)
    failing_df = spark.range(8, numPartitions=1).selectExpr(
        "id", "IF(id = 7, raise_error('disk full'), 'a') AS name"
    )
    with pytest.raises(Exception, match="disk full"):
        write_in_order(
            [(table, rows((1, "a")), "append"), (other_table, failing_df, "append")]
        )
    assert table.read().count() == other_table.read().count() == 0
    assert list(tmp_path.rglob("*.parquet")) == []


def test_staged_write_is_invisible_and_fails_on_commit_conflict(table, rows):
    with PendingWrite(table) as pending_write:
        assert pending_write.stage(rows((1, "slow"))).count() == 1
        assert table.read().count() == 0
        table.write(rows((2, "fast")), "append")
        with pytest.raises(FileExistsError):
            pending_write.publish("append")
    assert_same_rows(table.read(), [(2, "fast")])
    assert table.unused_folders() == []


def test_upserts_replace_by_key_and_compact_at_folder_limit(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_UPSERT_FOLDERS", 3)
    target = Table(spark, str(tmp_path), SCHEMA, keys=["id"]).write(
        rows((1, "a"), (2, "a"), (None, "a")), "overwrite"
    )
    target.write(rows((2, "b"), (None, "b")), "upsert").write(
        rows((2, None), (3, "c")), "upsert"
    )
    assert_same_rows(target.read(), [(1, "a"), (2, None), (3, "c"), (None, "b")])
    target.write(rows((1, "d")), "upsert")
    assert len(target.current_folders()) == 1
    assert_same_rows(target.read(), [(1, "d"), (2, None), (3, "c"), (None, "b")])


def test_max_key_spans_all_writes_and_ignores_empty_writes(table, rows):
    assert table.highest("id") == table.write(rows(), "append").highest("id") == 0
    assert (
        table.write(rows((2**40, "a"), (-1, "b")), "append")
        .write(rows((7, "c")), "append")
        .highest("id")
        == 2**40
    )
    assert table.write(rows((None, "d")), "append").highest("id") == 2**40


def test_max_key_reads_only_parquet_footer(spark, tmp_path, table):
    source_path = tmp_path / "original.parquet"
    pq.write_table(pa.table({"id": [3, 9, 4], "name": list("abc")}), source_path)
    # Corrupt the first page so the result can only come from the footer statistics.
    content = source_path.read_bytes()
    source_path.write_bytes(content[:4] + b"\xff" * 32 + content[36:])
    assert table.create([str(source_path)]).highest("id") == 9
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_max_key_handles_files_without_statistics(tmp_path, table):
    source_path = str(tmp_path / "original.parquet")
    pq.write_table(
        pa.table({"id": [3, 9, 4], "name": list("abc")}),
        source_path,
        write_statistics=False,
    )
    assert table.create([source_path]).highest("id") == 9


def test_upsert_requires_keys(table, rows):
    with pytest.raises(ValueError, match="upsert"):
        table.write(rows((1, "a")), "upsert")


def test_writes_to_shallow_clone_do_not_modify_source(spark, tmp_path, table, rows):
    source_path = str(tmp_path / "original")
    rows((1, "a")).write.parquet(source_path)
    table.create([source_path]).write(rows((2, "b")), "append").create()
    assert_same_rows(Table(spark, table.path).read(), [(1, "a"), (2, "b")])
    table.write(rows(), "overwrite")
    assert_same_rows(spark.read.parquet(source_path), [(1, "a")])


def test_partition_values_are_preserved_across_writes(spark, tmp_path, rows):
    partitioned = Table(spark, str(tmp_path), SCHEMA, partition_by=["name"])
    partitioned.write(rows((1, "/a")), "append").write(rows(), "append").write(
        rows((2, "/a"), (3, "007")), "append"
    )
    assert_same_rows(partitioned.read(), [(1, "/a"), (2, "/a"), (3, "007")])


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        materialized = run_concurrently(
            spark, {name: lambda: materialize(spark.range(1), "trial") for name in "ab"}
        )
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in materialized.values()
        ]
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_latest_version_lookup_avoids_linear_scan(spark, table, monkeypatch):
    for version in range(-1, 99):
        table._publish(
            {**table._empty, "number": version, "writers": {"job": version + 1}}
        )
    reopened = Table(spark, table.path)
    checked_paths = []
    original_exists = reopened._files.exists
    monkeypatch.setattr(
        reopened._files,
        "exists",
        lambda path: checked_paths.append(path) or original_exists(path),
    )
    assert reopened.has(WriteId("job", 99)) and not reopened.has(WriteId("job", 100))
    assert len(checked_paths) <= 15
