"""Extraction queries that replay the API responses recorded in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.scratch import scratch_path
from tillhouse.sources.api import RecordedApi
from tillhouse.sources.extract import extract, build_page_report, read_landed_records
from tillhouse.sources.folder import read_table


def extract_endpoint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page with retries, land each endpoint's records as JSON files, and read them back."""
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    landing_dir = scratch_path(spark, "landing")
    extract(api, api.pages).land(landing_dir)
    return read_landed_records(spark, landing_dir)


def extract_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's attempts, outcome and backoff time, so failed pages can be detected before a load."""
    return build_page_report(read_table(spark, data_dir, "api_responses")).drop(
        "response_id"
    )
