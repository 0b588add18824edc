"""Base classes for streaming jobs, providing checkpointing and exactly-once writes."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.files import FileSystem
from tillhouse.scratch import scratch_scope
from tillhouse.session import session_settings
from tillhouse.sources.table import Mode, Table, WriteId

# State grows unbounded without a watermark, so on a cluster keep it on disk (RocksDB) instead of on the heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted disk the default checkpoint manager spawns several processes per file, and Hadoop already adds checksums.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, and by default its tables, under `folder`.

    On restart, Spark replays the last unfinished batch. Every write carries the batch ID, and a
    table that has already committed it skips the write, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Runs at `trigger_interval`, such as '1 minute', or if omitted, processes all available data and stops.
        `partitions` overrides the session's shuffle partition count. Stateful queries keep the count from
        their first run.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        # A query takes a copy of the session's settings when it starts.
        with _start_lock, session_settings(self.spark, self._settings(partitions)):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all batches processed so far."""

    def _settings(self, partitions: int | None) -> dict[str, str]:
        defaults = (
            {}
            if self.spark.sparkContext.master.startswith("local")
            else dict(_CLUSTER_SETTINGS)
        )
        if FileSystem(self.spark, self.folder).qualify(self.folder).startswith("file:"):
            defaults |= _MOUNTED_DISK_SETTINGS
        settings = {
            name: self.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        return settings | (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            self.store(batch, WriteId(query_id, batch_id))


class AggregatingJob(StreamJob):
    """A job whose `transform` keeps aggregates in Spark's state store. Each batch writes only the changed rows."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, mode: Mode = "upsert"
    ):
        super().__init__(spark, folder)
        self.table = table
        self.mode = mode

    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        if self.table.has(write_id):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.write(batch, self.mode, write_id)

    def result(self) -> DataFrame:
        return self.table.read()
