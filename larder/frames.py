"""Small DataFrame helpers shared by operators and jobs."""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from larder.errors import MissingColumnError
from larder.functions.text import quoted, string_literal

_MIN_ROWS_PER_PARTITION = 100_000


def find_fields(df: DataFrame, names: Iterable[str]) -> dict[str, StructField]:
    """Map each name found in `df` to its schema field, respecting `spark.sql.caseSensitive`."""
    case_sensitive = (
        df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    normalize = str if case_sensitive else str.lower
    fields = {normalize(field.name): field for field in df.schema}
    return {
        name: fields[normalize(name)] for name in names if normalize(name) in fields
    }


def require_field(df: DataFrame, *candidates: str) -> StructField:
    """Return the field of the first candidate column in `df`, or raise `MissingColumnError`."""
    matches = list(find_fields(df, candidates).values())
    if not matches:
        raise MissingColumnError(
            f"no column {' or '.join(candidates)} among {df.columns}"
        )
    return matches[0]


def with_columns_no_pushdown(
    df: DataFrame, exprs: Mapping[str, str], drop: Collection[str] = ()
) -> DataFrame:
    """Add or replace columns from SQL expressions, blocking predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which multiplies the cost of parsing or scoring. A filter on a generator's output
    cannot be pushed down, so the values are passed through a single-row generator. Use `drop` to
    remove helper columns that only the expressions need.
    """
    aliases = {name: f"_draft_{index}" for index, name in enumerate(exprs)}
    retained_cols = [name for name in df.columns if name not in drop]
    other_cols = [quoted(name) for name in retained_cols if name not in exprs]
    fields = ", ".join(f"{alias} AS {quoted(name)}" for name, alias in aliases.items())
    aliased_df = df.selectExpr(
        *other_cols, *(f"{exprs[name]} {aliases[name]}" for name in aliases)
    )
    result_df = aliased_df.selectExpr(*other_cols, f"inline(array(struct({fields})))")
    if len(other_cols) == len(retained_cols):
        return result_df
    return result_df.selectExpr(*map(quoted, dict.fromkeys([*retained_cols, *exprs])))


def unpivot_fields(
    df: DataFrame, id_cols: Sequence[str], label_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Unpivot each row to one row per entry in `fields`, which maps labels to SQL select lists."""
    structs = (
        f"struct({string_literal(name)} AS {label_col}, {select_list})"
        for name, select_list in fields.items()
    )
    return df.selectExpr(*id_cols, f"inline(array({', '.join(structs)}))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def coalesce_small_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a DataFrame of about `row_count` rows to avoid writing small files.

    Spark does this automatically after a shuffle, but not for cached data.
    """
    return df.coalesce(row_count // _MIN_ROWS_PER_PARTITION + 1)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a `with` block. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
