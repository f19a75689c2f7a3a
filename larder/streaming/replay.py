"""Replay a stored table through a streaming job to test the job on real data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, rand, unix_micros
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import count_earlier, from_micros
from larder.sources.storage import Storage, join, scratch_folder
from larder.streaming.runtime import Schedule, read_parquet_stream, await_queries

Job = Callable[[DataFrame, Schedule], Sequence[StreamingQuery]]


def replay(
    df: DataFrame, job: Job, num_chunks: int = 3, in_order_of: str | None = None
) -> None:
    """Feed all rows of `df`, unchanged, to a streaming job as chunks of Parquet files.

    The job runs once per chunk and resumes from its checkpoint, as it would under a scheduler.
    Rows are split randomly, or chronologically if `in_order_of` names a timestamp column.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(df.sparkSession, "replay")
    storage = Storage(spark)
    staging_dir = join(scratch_dir, "waiting")
    input_dir = join(scratch_dir, "inbox")
    chunked_df = df.withColumn("portion", _delivery_index(df, num_chunks, in_order_of))
    chunked_df.write.parquet(staging_dir, partitionBy="portion")
    parallelism = spark.sparkContext.defaultParallelism
    schedule = Schedule(join(scratch_dir, "checkpoint"), partitions=parallelism)
    for chunk_index in range(num_chunks):
        chunk_dir = join(staging_dir, f"portion={chunk_index}")
        if storage.exists(chunk_dir):
            storage.move(chunk_dir, join(input_dir, str(chunk_index)))
            stream = read_parquet_stream(spark, input_dir, df.schema.toDDL())
            await_queries(job(stream, schedule))


def _delivery_index(df: DataFrame, num_chunks: int, in_order_of: str | None) -> Column:
    if in_order_of is None:
        return floor(rand(seed=0) * num_chunks)
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = df.select(unix_micros(in_order_of).alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    return expr(
        count_earlier(
            in_order_of, [from_micros(int(boundary)) for boundary in boundaries]
        )
    )
