"""Read column statistics from Parquet footers to avoid scanning rows."""

import logging
from collections.abc import Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def read_column_max(
    spark: SparkSession, paths: Sequence[str], schema: str, column: str
) -> int | None:
    """Return the maximum of an integer column across Parquet paths, or None if it has no values.

    Falls back to a column scan only if the footer statistics can't provide the maximum.
    """

    def query_max(session: SparkSession) -> int | None:
        df = session.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return df.selectExpr(f"max({column})").first()[0]

    try:
        return query_max(_get_aggregate_pushdown_session(spark))
    except (Py4JJavaError, PySparkException):
        log.warning(
            "The footers don't give the maximum of %s, so the column is scanned", column
        )
        return query_max(spark)


@lru_cache(maxsize=1)
def _get_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a session with Parquet aggregate pushdown enabled.

    Pushdown requires the DataSource V2 reader. A separate session isolates that setting from other jobs.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session
