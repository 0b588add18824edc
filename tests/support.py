"""Shared test helpers."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plain_sql import statement
from tillhouse.session import session_settings
from tillhouse.sources.folder import SCHEMAS

# Plan small inputs as if they were large by disabling partition coalescing and automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _row_sort_key(row: Sequence) -> list:
    return [
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a floating-point tolerance far below one cent."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_reference_sql(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the named reference query in DuckDB and return its (column, Spark type) pairs and rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(statement(name))
        spark_types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or table name; columns missing from a dict row are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def write_data_folder(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence | dict]]
) -> str:
    """Write every table to `data_dir` as Parquet; omitted tables are empty. Requires an active SparkSession."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), StructType.fromDDL(ddl)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan, with untruncated paths, of every collect and Parquet write in the block."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", lambda df: original_collect(record_plan(df)))
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans
