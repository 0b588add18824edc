"""Streaming ingestion of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import QUARANTINE_SCHEMA
from tillhouse.scratch import materialize
from tillhouse.sources.extract import explode_responses_with_json, with_record_count
from tillhouse.sources.fetching import FIRST_ERROR_STATUS
from tillhouse.sources.table import Table, WriteId, write_in_order
from tillhouse.streaming.job import StreamJob

HEALTH_WINDOW = "10 minutes"


class ResponseIngest(StreamJob):
    """Stores records from successful responses by endpoint, quarantines failed responses, and tracks endpoint health.

    Responses are deduplicated against a narrow ledger of all ingested responses, however late a duplicate arrives.
    """

    _RECORDS = "response_id bigint, page_no bigint, item_index int, record string, endpoint string"
    _LEDGER = (
        "response_id bigint, endpoint string, requested_at timestamp_ntz, records int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.records = Table(
            spark, f"{folder}/records", self._RECORDS, partition_by=["endpoint"]
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.ledger = Table(spark, f"{folder}/ledger", self._LEDGER)

    def store(self, batch: DataFrame, write_id: WriteId) -> None:
        # IDs increase over time, so this filter skips ledger files that predate the batch's oldest response.
        ingested = self.ledger.read().filter(
            F.col("response_id") >= batch.agg(F.min("response_id")).scalar()
        )
        new_responses = batch.dropDuplicates(["response_id"]).join(
            ingested, "response_id", "left_anti"
        )
        new_responses = materialize(with_record_count(new_responses), "responses")
        failures = new_responses.filter("records IS NULL").selectExpr(
            "endpoint AS source",
            f"""CASE WHEN status IS NULL THEN 'timeout'
                     WHEN status >= {FIRST_ERROR_STATUS} THEN concat('status ', status)
                     ELSE 'no JSON array' END AS reason""",
            "to_json(struct(*)) AS record",
        )
        # Write the ledger last so that a retry after a partial failure finds the same new responses.
        writes = {
            self.records: explode_responses_with_json(new_responses),
            self.quarantine: failures,
            self.ledger: new_responses,
        }
        write_in_order(
            [(table, df, "append") for table, df in writes.items()], write_id
        )

    def result(self) -> DataFrame:
        """Return response, failure and record counts per endpoint and ten-minute window of request time."""
        return (
            self.ledger.read()
            .withColumn(
                "window_start", F.window("requested_at", HEALTH_WINDOW)["start"]
            )
            .groupBy("endpoint", "window_start")
            .agg(
                F.expr("count(*) AS responses"),
                F.expr("count_if(records IS NULL) AS failures"),
                F.expr("coalesce(sum(records), 0) AS records"),
            )
        )
