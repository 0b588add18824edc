"""Test every built-in query on typical, edge-case and empty tables, comparing to reference SQL where available.

The physical plans of each query's result and writes are checked for scalability problems.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row

from tests.support import CLUSTER_LIKE_CONF
from tillhouse.catalog import discover_queries
from tillhouse.session import session_settings

QUERIES = discover_queries()
# Only these queries use an unpartitioned window. Its input is bounded: one row per day, or ten rows after a limit.
BOUNDED_WINDOW_QUERIES = {"daily_revenue_trend", "top_products"}

_plans: ContextVar[list[str]] = ContextVar("plans")


class QueryRun(NamedTuple):
    columns: list[tuple[str, str]]
    rows: list[Row]
    plans: str


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def runs(request, spark, data_root, odd_dir, empty_dir):
    """Yield a data directory and a future per selected query. Queries run concurrently, as each leaves cores idle."""
    data_dir = {"ordinary": f"{data_root}/sf0.01", "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run_query(name):
        _plans.set([])
        result_df = QUERIES[name](spark, data_dir)
        return QueryRun(
            result_df.dtypes,
            result_df.collect(),
            "".join([*_plans.get(), get_physical_plan(result_df)]),
        )

    def capture_plan_and_write(writer, *args, **kwargs):
        _plans.get([]).append(get_physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    write_parquet = DataFrameWriter.parquet
    conf = CLUSTER_LIKE_CONF if request.param == "odd" else {}
    with session_settings(spark, conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        pool = ThreadPoolExecutor(max_workers=4)
        query_names = [case["name"] for case in cases if case["runs"] == request.param]
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
