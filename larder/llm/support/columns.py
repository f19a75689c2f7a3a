"""Apply Arrow kernels to text columns and add the results to a DataFrame."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

SLICE_BYTES = 2 << 20


def sanitize_text(column: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return bounds of contiguous slices, each smaller than `limit` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // limit)) + 1
    return pairwise([0, *boundaries.tolist(), len(sizes)])


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of about `SLICE_BYTES` each, without splitting any text."""
    for start, stop in iter_slice_bounds(
        pc.binary_length(texts).to_numpy(), SLICE_BYTES
    ):
        yield texts[start:stop]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, dtype: str
) -> Column:
    """Apply an Arrow kernel that returns one value of type `dtype` per row to a text column.

    The kernel receives null-free slices from `iter_text_slices`, so its memory use is independent
    of the session's batch size. The UDF is marked non-deterministic only to prevent Catalyst from
    re-evaluating it in every filter that uses the result.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_text_slices(batch))
        # Release memory, since the idle worker stays alive during the JVM's peak-memory stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return arrow_udf(apply_kernel, dtype).asNondeterministic()(sanitize_text(text))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name("fields", df)
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors need not install the package.

    Each Python worker unpickles it once and caches it for all tasks in a stage.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
