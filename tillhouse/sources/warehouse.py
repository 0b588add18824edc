"""Warehouse storage: the four star schema tables, the quarantine and the load reports, under one folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import LOAD_REPORT_SCHEMA, QUARANTINE_SCHEMA, TABLES, TableSpec
from tillhouse.scratch import scratch_path
from tillhouse.sources.folder import table_path
from tillhouse.sources.table import Table
from tillhouse.star import StarSchema


class Warehouse:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.quarantine = Table(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)
        self.load_reports = Table(spark, f"{path}/load_reports", LOAD_REPORT_SCHEMA)
        self._tables = {
            spec.name: Table(
                spark,
                f"{path}/{spec.name}",
                spec.ddl,
                [spec.natural_key] if spec.natural_key else [],
            )
            for spec in TABLES
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a temporary warehouse with the same lifetime as other scratch data."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def create(self, copy_of: str | None = None) -> "Warehouse":
        """Create any missing tables, either empty or as shallow clones of those in the `copy_of` data folder.

        A clone references the source files and never modifies them, so creating it is instant at any size.
        """
        for name, table in self._tables.items():
            table.create([table_path(copy_of, name)] if copy_of else [])
        return self

    def table(self, spec: TableSpec) -> Table:
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def star(self) -> StarSchema:
        return StarSchema(lambda name: self._tables[name].read())
