"""Extract ordered collections of raw records from API responses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.variants import (
    allow_duplicate_keys,
    integer_at,
    is_object,
    parse_json_array,
    json_array_size,
)
from tillhouse.operators.groups import get_top_n_per_group
from tillhouse.operators.ordering import with_running_values
from tillhouse.sources.api import PAGE_KEY, PageSource
from tillhouse.sources.fetching import FIRST_ERROR_STATUS, RetryPolicy

_RESPONSE_KEY = [*PAGE_KEY, "response_id"]
_LANDED_SCHEMA = "pos bigint, page_no bigint, item_index int, record_id bigint, record string, endpoint string"


class Extraction(NamedTuple):
    """The result of `extract`.

    `pages` is the output of `build_page_report`. `responses` holds each page's first successful
    response, with the position of its first record in `first_pos`.
    """

    pages: DataFrame
    responses: DataFrame

    def elements(self, endpoint: str) -> DataFrame:
        """Return one endpoint's records as `element`, numbered consecutively by `pos`."""
        elements = explode_responses(
            self.responses.filter(F.col("endpoint") == endpoint)
        )
        return elements.selectExpr("first_pos + item_index AS pos", "element")

    def land(self, folder: str) -> None:
        """Write all records, including `pos`, to a new folder as JSON Lines partitioned by endpoint."""
        records = explode_responses_with_json(self.responses).select(
            "endpoint",
            F.expr("first_pos + item_index AS pos"),
            "page_no",
            "item_index",
            integer_at("element", "id").alias("record_id"),
            "record",
        )
        records.write.partitionBy("endpoint").json(folder)


def _non_error_body(responses: DataFrame) -> Column:
    """Return the response body, or null if the status is missing or an error."""
    allow_duplicate_keys(responses.sparkSession)
    return F.expr(f"IF(status < {FIRST_ERROR_STATUS}, body, NULL)")


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add `records`: the array length of a successful response, and null for a failed one."""
    return responses.withColumn("records", json_array_size(_non_error_body(responses)))


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per array element, with `item_index` and a variant `element`."""
    elements = F.posexplode(parse_json_array(_non_error_body(responses))).alias(
        "item_index", "element"
    )
    return responses.select("*", elements).drop("body")


def explode_responses_with_json(responses: DataFrame) -> DataFrame:
    """Like `explode_responses`, but also return each element as JSON text in `record`.

    The text comes from a second parse, since a variant would serialize 9.0 as the integer 9. That parse
    unquotes strings and drops nulls, so those values are serialized from the variant instead.
    """
    zipped = F.arrays_zip(
        parse_json_array(_non_error_body(responses)),
        F.from_json("body", "array<string>"),
    )
    pairs = F.posexplode(
        zipped.cast("array<struct<element:variant, record:string>>")
    ).alias("item_index", "_pair")
    exploded = responses.select("*", pairs).select("*", "_pair.*").drop("body", "_pair")
    is_json = is_object("element") | F.expr("record IS DISTINCT FROM string(element)")
    return exploded.withColumn(
        "record", F.when(is_json, F.col("record")).otherwise(F.to_json("element"))
    )


def deduplicate_responses(
    responses: DataFrame, endpoint: str | None = None
) -> DataFrame:
    """Return non-error responses deduplicated by response key, optionally filtered to one endpoint."""
    non_error_responses = responses.filter(f"status < {FIRST_ERROR_STATUS}")
    if endpoint is not None:
        non_error_responses = non_error_responses.filter(F.col("endpoint") == endpoint)
    return non_error_responses.dropDuplicates(_RESPONSE_KEY)


def build_page_report(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report each page's fetch outcome, counting attempts until the first success or the retry limit.

    `response_id` identifies the last attempt counted. Records are counted map-side, so bodies are never shuffled.
    """
    record_counts = (
        with_record_count(responses)
        .select(*_RESPONSE_KEY, "status", "records")
        .distinct()
    )
    allowed_attempts = get_top_n_per_group(
        record_counts, PAGE_KEY, ["response_id"], policy.attempts
    ).withColumnRenamed("place", "attempts")
    first_success_or_last = [
        F.expr("records IS NULL"),
        F.expr("IF(records IS NULL, -attempts, attempts)"),
    ]
    total_waits_sql = ", ".join(
        str(policy.total_wait(attempts_used))
        for attempts_used in range(1, policy.attempts + 1)
    )
    return get_top_n_per_group(
        allowed_attempts, PAGE_KEY, first_success_or_last, 1
    ).selectExpr(
        *_RESPONSE_KEY,
        "attempts",
        "CASE WHEN records IS NULL THEN 'failed' WHEN attempts = 1 THEN 'ok' ELSE 'retried' END AS outcome",
        "status AS last_status",
        f"element_at(array({total_waits_sql}), attempts) AS wait_seconds",
        "coalesce(records, 0) AS records",
    )


def extract(source: PageSource, pages: DataFrame) -> Extraction:
    """Fetch the pages and order each endpoint's records by page, then array position.

    A page whose attempts all fail yields no records and raises no error. Positions come from a running total
    over the page sizes, so the records themselves are never sorted.
    """
    responses = source.fetch(pages)
    report = with_running_values(
        build_page_report(responses, source.policy),
        ["endpoint"],
        ["page_no"],
        totals={"_end": "records"},
    )
    page_offsets = report.filter("records > 0").selectExpr(
        *_RESPONSE_KEY, "_end - records AS first_pos"
    )
    return Extraction(
        report.drop("_end"),
        deduplicate_responses(responses).join(page_offsets, _RESPONSE_KEY),
    )


def read_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(folder, _LANDED_SCHEMA).select(
        "endpoint", "pos", "page_no", "item_index", "record_id", "record"
    )
