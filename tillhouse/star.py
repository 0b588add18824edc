"""The four warehouse tables as DataFrames, with the dimension joins shared by reports."""

import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tillhouse.functions.text import full_name
from tillhouse.schemas import DIM_DATE, DIM_PRODUCT, DIM_USER, FACT_ORDERS, TABLES

# Maps PostgreSQL cast types to Spark types. Spark would treat a bare `numeric` as a decimal with scale 0.
_CASTS = {"numeric": "decimal(38,12)", "text": "string"}
_COMMENT_OR_QUOTED = (
    r"""--[^\n]*|/\*.*?\*/|(?P<quote>['"`])(?:\\.|(?!(?P=quote))[^\\])*(?P=quote)"""
)
_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\n]*|/\*.*?\*/)*+"
_CAST = rf"(?P<lead>::{_WHITESPACE_OR_COMMENTS}|\bAS\b{_WHITESPACE_OR_COMMENTS}(?=numeric{_WHITESPACE_OR_COMMENTS}\)))(?P<type>numeric|text)\b(?!{_WHITESPACE_OR_COMMENTS}\()"
_QUOTED_OR_CAST = re.compile(f"{_COMMENT_OR_QUOTED}|{_CAST}", re.IGNORECASE | re.DOTALL)


class StarSchema:
    """A read-only view of a warehouse. `read_table`, such as `spark.table`, is called at most once per table name.

    The `with_*` joins are inner joins that add only the named attributes. They use no broadcast
    hint because dimensions grow: Spark broadcasts a dimension only if it is small enough.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "StarSchema":
        return cls(tables.__getitem__)

    def pinned(self) -> "StarSchema":
        """Open all four tables now, so that subsequent jobs read the same snapshot of the warehouse."""
        return StarSchema.of(
            **{spec.name: self.table(spec.name) for spec in reversed(TABLES)}
        )

    @property
    def dates(self) -> DataFrame:
        return self.table(DIM_DATE.name)

    @property
    def users(self) -> DataFrame:
        return self.table(DIM_USER.name)

    @property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCT.name)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_ORDERS.name)

    def with_date(self, df: DataFrame, *attributes: str) -> DataFrame:
        return df.join(self.dates.select("date_key", *attributes), "date_key")

    def with_product(self, df: DataFrame, *attributes: str) -> DataFrame:
        return df.join(self.products.select("product_key", *attributes), "product_key")

    def with_user(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join user attributes onto `df`. The derived `customer_name` is available alongside the stored columns."""
        users = self.users.withColumn(
            "customer_name", full_name("first_name", "last_name")
        )
        return df.join(users.select("user_key", *attributes), "user_key")

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL query that references the four tables by name.

        Casts to `numeric` and `::text` in queries written for the published database are translated to Spark types.
        Existing session views are unaffected, even those with the same names.
        """
        translated = _QUOTED_OR_CAST.sub(
            lambda match: (
                match["lead"] + _CASTS[match["type"].lower()]
                if match["type"]
                else match[0]
            ),
            statement,
        )
        query = translated.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
        tables = {spec.name: self.table(spec.name) for spec in TABLES}
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        return self.facts.sparkSession.sql(f"WITH {ctes} (\n{query}\n)", **tables)
