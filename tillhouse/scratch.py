"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import FileSystem, OwnFolder
from tillhouse.session import session_settings

_active_scope: ContextVar[OwnFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def _create_scratch_folder(spark: SparkSession) -> OwnFolder:
    root = get_shared_root(spark)
    return FileSystem(spark, root).new_folder(root, "tillhouse-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in the block on exit. DataFrames that read it must not be used afterwards."""
    folder = _create_scratch_folder(spark)
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared path, deleted when the enclosing `scratch_scope` (or, if none, the application) exits."""
    folder = _active_scope.get()
    if folder is None:
        folder = _create_scratch_folder(spark)
        folder.remove_at_exit()
    return f"{folder.path}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage. Unlike a cache, the result survives executor loss, and downstream steps
    get column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but also delete the shuffle files to free disk space before the next large step.

    By default Spark keeps shuffle files until their plan is garbage collected, which can take half an hour.
    """
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, name)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each action deletes its shuffle files on completion."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is preserved, so partitions are recomputed after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
