"""Inner and left joins that handle join key skew on the left side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from larder.frames import create_local_df
from larder.llm.support.columns import unique_column_name
from larder.operators.keyed import ROWS_PER_SLICE, estimate_hot_key_slices

MAX_LOOKUP_ROWS = 200_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized lookup table of fixed-width rows: broadcast if small, salted if not."""
    if lookup_df.count() <= MAX_LOOKUP_ROWS:
        return df.join(broadcast(lookup_df), key, how)
    return join_salted(df, lookup_df, key, how, census=census)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting hot keys in `df` and replicating their lookup rows per salt.

    If `df` is expensive to scan, pass a narrow table with the same keys as `census` to estimate key
    frequencies from it instead.
    """
    hot_keys = estimate_hot_key_slices(
        df if census is None else census, key, rows_per_slice
    )
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), key, how)
    slices, salt = (
        unique_column_name(name, df, lookup_df) for name in ("slices", "salt")
    )
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {slices} bigint"
    hot_keys_df = broadcast(create_local_df(df.sparkSession, hot_keys.items(), schema))
    num_salts = coalesce(slices, lit(1))
    # Hash the partition id too, so that even identical rows are spread across salts.
    row_hash = xxhash64(spark_partition_id(), *_get_integer_columns(df))
    left_df = df.join(hot_keys_df, key, "left").withColumn(
        salt, pmod(row_hash, num_salts)
    )
    right_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        salt, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left_df.drop(slices)
        .join(right_df.drop(slices).hint("merge"), [key, salt], how)
        .drop(salt)
    )


def _get_integer_columns(df: DataFrame) -> list:
    return [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if dtype in ("int", "bigint")
    ]
