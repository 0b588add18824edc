"""Fetch pages from the shop's API, either live or from recorded responses.

Both sources turn a DataFrame of page keys (`endpoint`, `page_no`) into *responses*: one row per
request attempt, with `response_id` (increasing within a page), `status` (null after a timeout) and `body`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.groups import join_group_summary
from tillhouse.scratch import materialize
from tillhouse.sources.fetching import ATTEMPT_SCHEMA, Fetcher, RetryPolicy

PAGE_KEY = ["endpoint", "page_no"]


class PageSource(Protocol):
    @property
    def policy(self) -> RetryPolicy: ...

    def fetch(self, pages: DataFrame) -> DataFrame: ...


def build_page_requests(
    spark: SparkSession, page_counts: Mapping[str, int]
) -> DataFrame:
    """Return keys for pages 1 to n of each endpoint, given counts such as `{"/users": 40, "/carts": 900}`."""
    endpoint_dfs = (
        spark.range(1, count + 1).select(
            F.lit(endpoint).alias("endpoint"), F.expr("id AS page_no")
        )
        for endpoint, count in page_counts.items()
    )
    return reduce(DataFrame.union, endpoint_dfs)


@dataclass(frozen=True)
class LiveApi:
    """Fetches pages on the executors, with at most `connections` concurrent requests.

    `url_pattern` is a format string such as 'https://shop.example{endpoint}?page={page_no}'.
    """

    url_pattern: str
    fetcher: Fetcher = Fetcher()
    connections: int = 16

    @property
    def policy(self) -> RetryPolicy:
        return self.fetcher.policy

    def fetch(self, pages: DataFrame) -> DataFrame:
        """Fetch pages and materialize the responses, so downstream steps and retries don't call the API again."""
        partitioned_pages = (
            pages.select(PAGE_KEY).repartition(self.connections, *PAGE_KEY).distinct()
        )
        fetch_all = partial(self.fetcher.fetch_all, self.url_pattern)
        return materialize(
            partitioned_pages.mapInArrow(fetch_all, from_arrow_schema(ATTEMPT_SCHEMA)),
            "responses",
        )


@dataclass(frozen=True)
class RecordedApi:
    """Replays the responses of an earlier extraction, without network calls or retry delays."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str) -> "RecordedApi":
        """Load saved response bodies, one JSON array per file at `<folder>/<endpoint>/<page number>.json`."""
        responses = spark.read.text(f"{folder}/*/*.json", wholetext=True).selectExpr(
            "concat('/', element_at(split(_metadata.file_path, '/'), -2)) AS endpoint",
            "bigint(substring_index(_metadata.file_name, '.', 1)) AS page_no",
            "1L AS response_id",
            "200 AS status",
            "value AS body",
        )
        return cls(responses)

    @cached_property
    def pages(self) -> DataFrame:
        """The distinct keys of all recorded pages."""
        return self.responses.select(PAGE_KEY).distinct()

    def fetch(self, pages: DataFrame) -> DataFrame:
        if pages is self.pages:
            return self.responses
        return join_group_summary(
            self.responses, pages.select(PAGE_KEY), PAGE_KEY, "left_semi"
        )
