"""Stage intermediate tables in the session's shared folder.

Materializing a table truncates lineage, keeps generated row ids stable and survives executor loss.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.llm.support.columns import SLICE_BYTES
from larder.session import temporary_settings, get_unset_defaults
from larder.sources.storage import join, scratch_folder, temporary_folder, unique_name

StageFn = Callable[[DataFrame], DataFrame]

# Spark's default batch sizes assume narrow rows. Document batches reach tens of megabytes, and each
# task holds several copies: in the reader, in Arrow buffers, on the socket and in Python.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
# Ids and hashes have high cardinality, so Parquet would build dictionaries only to discard them.
# Keep row groups small because both the writer and the reader buffer a full row group in memory.
_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
}


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small batch sizes within a `with` block, unless the session already configures them."""
    return temporary_settings(spark, get_unset_defaults(spark, _SMALL_BATCH_CONF))


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch Parquet and reload it, for data a returned DataFrame depends on."""
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[StageFn]:
    """Yield a function that writes and reloads a DataFrame. Staged tables are deleted on exit."""
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _write_and_reload(df, join(folder, unique_name("table-")))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with use_small_batches(df.sparkSession):
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
