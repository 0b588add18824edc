"""A versioned Parquet table with atomic writes.

Plain Parquet can't be overwritten while it is being read, and a failed append exposes partial data. Here Spark
writes each batch to a new folder, and the batch is committed once a small version file lists that folder:

    <table>/_data/write=<id>/          Parquet files of one write
    <table>/_versions/0000000007.json  the schema, the table's data folders, each writer's last batch

Readers keep a snapshot of the version they opened. Folders that the latest version doesn't reference stay in
place, since readers may still be using them; `unused_folders` lists them for a retention job. A table supports
one writer at a time.
"""

import json
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.files import FileSystem
from tillhouse.operators.groups import join_group_summary, get_latest_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.statistics import read_column_max

Mode = Literal["append", "overwrite", "upsert"]

# Upserts are merged on read, so the table is compacted once it exceeds this many folders.
MAX_UPSERT_FOLDERS = 16


class WriteId(NamedTuple):
    """Idempotency key for a write: a load ID, or a streaming query ID and its increasing batch number."""

    writer: str
    batch: int = 0


class Table:
    """A versioned Parquet table.

    `schema` is a DDL string; if omitted, it is inferred from the written rows. `keys` are required for upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._files = FileSystem(spark, path)
        # The underscore hides the data from plain Parquet readers of `path`, which would otherwise mix all versions.
        self._data = f"{self.path}/_data"
        self._last_seen = -1
        self._empty = {
            "number": -1,
            "schema": schema,
            "keys": list(keys),
            "partition_by": list(partition_by),
            "folders": [],
            "writers": {},
        }

    def exists(self) -> bool:
        return self._latest()["number"] >= 0

    def create(self, source_paths: Sequence[str] = ()) -> "Table":
        """Create the table if it doesn't exist, optionally as a shallow clone of Parquet paths it never modifies."""
        if not self.exists():
            qualified_paths = [
                FileSystem(self.spark, path).qualify(path) for path in source_paths
            ]
            self._publish({**self._empty, "folders": qualified_paths})
        return self

    def read(self) -> DataFrame:
        version = self._latest()
        if version["schema"] is None:
            raise FileNotFoundError(f"No table at {self.path}")
        scan = partial(self._scan, version)
        paths = self._paths(version)
        if not paths:
            row = F.lit(None).cast(StructType.fromDDL(version["schema"])).alias("row")
            return self.spark.range(0).select(row).select("row.*").limit(0)
        if not version["keys"] or len(paths) == 1:
            return scan(*paths)
        changes = [
            scan(path).withColumn("_write", F.lit(index))
            for index, path in enumerate(paths[1:])
        ]
        latest_changes = get_latest_per_key(
            reduce(DataFrame.union, changes), version["keys"], "_write"
        ).drop("_write")
        return join_group_summary(
            scan(paths[0]),
            latest_changes.select(version["keys"]),
            version["keys"],
            "left_anti",
        ).union(latest_changes)

    def highest(self, column: str) -> int:
        """Return a column's maximum from file statistics, or 0 if empty. Upserts must never change the column."""
        version = self._latest()
        paths = self._paths(version)
        return (
            (read_column_max(self.spark, paths, version["schema"], column) or 0)
            if paths
            else 0
        )

    def has(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self._latest()["writers"].get(write_id.writer, -1) >= write_id.batch
        )

    def write(
        self, rows: DataFrame, mode: Mode, write_id: WriteId | None = None
    ) -> "Table":
        """Append `rows`, overwrite the table with them, or upsert them by key, depending on `mode`."""
        write_in_order([(self, rows, mode)], write_id)
        return self

    def compact(self) -> None:
        """Rewrite the table's current rows into a single data folder."""
        self.write(self.read(), "overwrite")

    def current_folders(self) -> list[str]:
        """Return the Parquet paths of the latest version, for clones and for tools that read plain Parquet."""
        return self._paths(self._latest())

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted writes. Safe to delete once no reader or writer is active."""
        referenced = set(self._latest()["folders"])
        return [
            f"{self._data}/{name}"
            for name in self._files.names(self._data)
            if name not in referenced
        ]

    def _scan(self, version: dict, *paths: str) -> DataFrame:
        if not version["partition_by"]:
            return self.spark.read.schema(version["schema"]).parquet(*paths)
        reader = self.spark.read.schema(f"{version['schema']}, write string").option(
            "basePath", self._data
        )
        return reader.parquet(*paths).drop("write")

    def _paths(self, version: dict) -> list[str]:
        """Resolve a version's folders to full paths.

        The table's own folders are stored by name so it can be relocated. A clone's sources are stored by full path.
        """
        return [
            folder if "/" in folder else f"{self._data}/{folder}"
            for folder in version["folders"]
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _latest(self) -> dict:
        """Find the latest version by exponential search from the last one seen. Relies on contiguous numbering."""
        number, step, expanding = self._last_seen, 1, True
        while step:
            found = self._files.exists(self._version_file(number + step))
            number = number + step * found
            expanding = expanding and found
            step = step * 2 if expanding else step // 2
        self._last_seen = number
        return (
            json.loads(self._files.read_text(self._version_file(number)))
            if number >= 0
            else self._empty
        )

    def _publish(self, metadata: dict) -> None:
        number = metadata["number"] + 1
        self._files.create_text(
            self._version_file(number), json.dumps({**metadata, "number": number})
        )


class PendingWrite:
    """A two-step write (write-audit-publish), so that staged rows can be audited before readers see them.

    Exiting the `with` block without publishing deletes the staged data.
    """

    def __init__(self, table: Table):
        self._table = table
        self._base = table._latest()
        self._folder = table._files.new_folder(table._data, "write=")
        self._schema = table._empty["schema"]
        self._published = False

    def __enter__(self) -> "PendingWrite":
        return self

    def __exit__(self, *exc_info) -> None:
        if (
            not self._published
            and self._folder.path not in self._table.current_folders()
        ):
            self._folder.remove()

    def stage(self, rows: DataFrame, **options: str) -> DataFrame:
        """Cast `rows` to the table's schema, write them without publishing, and read them back.

        `options` are passed to the Parquet writer.
        """
        if self._schema is None:
            self._schema = ", ".join(
                f"`{name}` {data_type}" for name, data_type in rows.dtypes
            )
        else:
            rows = rows.to(StructType.fromDDL(self._schema))
        rows.write.options(**options).parquet(
            self._folder.path, partitionBy=self._base["partition_by"] or None
        )
        return self._table._scan(
            {**self._base, "schema": self._schema}, self._folder.path
        )

    def publish(self, mode: Mode, write_id: WriteId | None = None) -> None:
        """Commit the staged rows to the table. Fails if a concurrent write committed first."""
        if mode not in ("overwrite", "upsert" if self._base["keys"] else "append"):
            raise ValueError(f"Can't write to {self._table.path} in mode {mode!r}")
        retained_folders = [] if mode == "overwrite" else self._base["folders"]
        self._table._publish(
            {
                **self._base,
                "schema": self._schema,
                "folders": [*retained_folders, self._folder.path.rpartition("/")[2]],
                "writers": self._base["writers"] | dict([write_id] if write_id else []),
            }
        )
        self._published = True
        if mode == "upsert" and len(retained_folders) >= MAX_UPSERT_FOLDERS:
            self._table.compact()


def write_in_order(
    writes: Sequence[tuple[Table, DataFrame, Mode]], write_id: WriteId | None = None
) -> list[DataFrame]:
    """Stage writes to several tables concurrently, then publish them in order. Return the written rows as stored.

    Tables that have already committed `write_id` are skipped.
    """
    uncommitted = [write for write in writes if not write[0].has(write_id)]
    if not uncommitted:
        return []
    with ExitStack() as stack:
        pending = {
            table.path: stack.enter_context(PendingWrite(table))
            for table, _, _ in uncommitted
        }
        jobs = {
            table.path: partial(pending[table.path].stage, rows)
            for table, rows, _ in uncommitted
        }
        staged = run_concurrently(uncommitted[0][0].spark, jobs)
        for table, _, mode in uncommitted:
            pending[table.path].publish(mode, write_id)
    return list(staged.values())
