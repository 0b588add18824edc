"""Read from a data folder containing one Parquet file or directory per table, named `<table>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_SCHEMAS, TABLES
from tillhouse.star import StarSchema

SCHEMAS = {**INPUT_SCHEMAS, **{spec.name: spec.ddl for spec in TABLES}}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse or input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(partial(read_table, spark, data_dir))
