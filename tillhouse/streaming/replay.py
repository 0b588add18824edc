"""Replay a stored table as a stream to backfill a streaming job or test it on historical data."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.files import FileSystem
from tillhouse.scratch import scratch_path, scratch_scope
from tillhouse.session import run_concurrently, partitions_for
from tillhouse.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, offset_column: str, batches: int = 3
) -> DataFrame:
    """Stream `df` through a job in consecutive ranges of `offset_column` (numeric, non-null) and return its result.

    The job stops after each batch and resumes from its checkpoint, as it would when run on a schedule.
    """
    spark = df.sparkSession
    quantiles = [(index + 1) / batches for index in range(batches)]
    row_count, upper_bounds = df.agg(
        F.count("*"), F.percentile_approx(offset_column, quantiles)
    ).first()
    above_bounds = [
        F.lit(True),
        *(F.col(offset_column) > bound for bound in (upper_bounds or [])[:-1]),
        F.lit(False),
    ]
    batch_dfs = {
        str(index): df.filter(above_lower & ~above_upper)
        for index, (above_lower, above_upper) in enumerate(pairwise(above_bounds))
    }

    with scratch_scope(spark):
        staging_dir = scratch_path(spark, "waiting")
        input_dir = scratch_path(spark, "inbox")
        run_concurrently(
            spark,
            {
                name: partial(batch.write.parquet, f"{staging_dir}/{name}")
                for name, batch in batch_dfs.items()
            },
        )
        for name in batch_dfs:
            FileSystem(spark, input_dir).move(
                f"{staging_dir}/{name}", f"{input_dir}/{name}"
            )
            stream = spark.readStream.schema(df.schema).parquet(f"{input_dir}/*")
            job.start(
                stream, partitions=partitions_for(spark, row_count)
            ).awaitTermination()
    return job.result()
