"""Key lookups for a micro-batch against a table upserted by earlier batches."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.groups import get_latest_per_key
from tillhouse.operators.merge import find_matching_rows
from tillhouse.sources.table import Table


def look_up_current_rows(
    table: Table, schema: str, batch: DataFrame, key: str
) -> DataFrame:
    """Return the current rows of `table`, read with `schema`, whose `key` is in the batch. Null keys never match.

    Reading the whole table would first merge all its upserts, which shuffles them and often the existing rows too.
    Filtering each write to the batch's keys before merging keeps the shuffle proportional to the batch size.
    """
    write_dfs = [
        table.spark.read.schema(schema)
        .parquet(folder)
        .withColumn("_write", F.lit(write_index))
        for write_index, folder in enumerate(table.current_folders())
    ]
    if not write_dfs:
        return table.read()
    matches = find_matching_rows(reduce(DataFrame.union, write_dfs), batch, key)
    return get_latest_per_key(matches, [key], "_write").drop("_write")
