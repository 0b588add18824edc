"""DataFrame operators that enforce database-style column types and constraints.

*Validated* rows carry a rejection `reason`, which is null for valid rows, and their source `record`
as a struct, variant or JSON string. Nothing is dropped until `filter_accepted` and `rejected` split them.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import decimal_text
from tillhouse.schemas import TableSpec, max_length, spark_type
from tillhouse.scratch import materialize


def _build_casts(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a cast for each column that doesn't have its declared type yet. Failed casts yield null."""
    casts = {}
    for name, actual_type in df.dtypes:
        declared_type = spark_type(spec.columns.get(name, actual_type))
        if actual_type == "string" and declared_type != "string":
            casts[name] = decimal_text(F.col(name)).try_cast(declared_type)
        elif actual_type != declared_type:
            casts[name] = F.expr(f"try_cast({name} AS {declared_type})")
    return casts


def build_type_violation_checks(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a predicate, true on violation, for each column that could violate its declared type. Nulls are valid."""
    casts = _build_casts(df, spec)
    checks = {}
    for name, declared_type in spec.columns.items():
        if name in casts:
            checks[name] = F.expr(f"{name} IS NOT NULL") & F.isnull(casts[name])
        elif name in df.columns and max_length(declared_type):
            checks[name] = F.expr(
                f"(length({name}) > {max_length(declared_type)}) IS TRUE"
            )
    return checks


def init_validation(df: DataFrame) -> DataFrame:
    """Add the validation columns if missing: a null `reason`, and the row's current values as `record`."""
    defaults = {"reason": "CAST(NULL AS string)", "record": "struct(*)"}
    missing = [
        f"{expr} AS {name}" for name, expr in defaults.items() if name not in df.columns
    ]
    return df.selectExpr("*", *missing) if missing else df


def reject(df: DataFrame, *reasons: Column) -> DataFrame:
    """Set `reason` to the first non-null value in `reasons` for each row that isn't already rejected."""
    # The one-element explode blocks predicate pushdown of later filters on `reason`. If pushed down, they
    # would duplicate all the upstream cleaning expressions and add seconds of optimizer time.
    return init_validation(df).withColumn(
        "reason", F.explode(F.array(F.coalesce("reason", *reasons)))
    )


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types, and reject rows with a missing required value or a type violation.

    Numbers are rounded to the declared scale from their shortest decimal form, with ties away from zero.
    """
    null_errors = [
        F.expr(f"IF({name} IS NULL, 'missing {name}', NULL)") for name in spec.required
    ]
    type_errors = [
        F.when(check, f"unfit {name}")
        for name, check in build_type_violation_checks(df, spec).items()
    ]
    return reject(df, *null_errors, *type_errors).withColumns(_build_casts(df, spec))


def reject_orphans(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Start validation by rejecting rows with a non-null foreign key that is missing from its dimension.

    The missing keys are materialized first. They are usually few enough for Spark to broadcast,
    which avoids shuffling `df` regardless of the size of the dimensions.
    """
    orphans_per_dimension = (
        find_orphans(df.select(key).distinct(), dimension, key).selectExpr(
            f"{key} AS value", f"'unknown {key}' AS reason"
        )
        for key, dimension in dimensions.items()
    )
    missing_keys = materialize(
        reduce(DataFrame.union, orphans_per_dimension), "missing_keys"
    )
    flagged = df
    for key in dimensions:
        unknown_keys = missing_keys.filter(f"reason = 'unknown {key}'").toDF(
            key, f"_unknown_{key}"
        )
        flagged = flagged.join(unknown_keys, key, "left")
    return flagged.selectExpr(
        *df.columns,
        f"coalesce({', '.join(f'_unknown_{key}' for key in dimensions)}) AS reason",
        f"struct({', '.join(df.columns)}) AS record",
    )


def serialize_rejected_records(df: DataFrame) -> DataFrame:
    """Keep `record` only for rejected rows, as JSON. Use before shuffling or storing validated rows."""
    json_expr = "record" if dict(df.dtypes)["record"] == "string" else "to_json(record)"
    return df.withColumn("record", F.expr(f"IF(reason IS NULL, NULL, {json_expr})"))


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NULL").drop("reason", "record")


def rejected(df: DataFrame, source: str) -> DataFrame:
    """Return the rejected rows in the quarantine table's schema."""
    rejected_df = serialize_rejected_records(df.filter("reason IS NOT NULL"))
    return rejected_df.select(F.lit(source).alias("source"), "reason", "record")


def find_orphans(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null foreign key has no match in the dimension."""
    return df.filter(f"{key} IS NOT NULL").join(dimension.select(key), key, "left_anti")


def find_key_violations(
    df: DataFrame, key: str, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per duplicate key value and one for null keys, with `rule`, `records` and any `extra_aggs`."""
    return (
        df.groupBy(key)
        .agg(F.expr("count(*) AS records"), *extra_aggs)
        .filter(f"{key} IS NULL OR records > 1")
        .withColumn("rule", F.expr(f"IF({key} IS NULL, 'null_key', 'repeated_key')"))
    )
