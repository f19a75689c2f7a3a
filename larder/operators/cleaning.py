"""Conform product sources to the feature schema: an id and one validated double per measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
)

from larder.frames import (
    with_columns_no_pushdown,
    find_fields,
    unpivot_fields,
    require_field,
)
from larder.functions.measures import is_invalid, is_valid, parse_decimal, strict_cast
from larder.functions.text import double_literal, quoted
from larder.schema import MEASURES, Measure


def cast_key(df: DataFrame, field: StructField, name: str, sql_type: str) -> DataFrame:
    """Cast and rename a key column. Malformed values fail the job; nulls are preserved."""
    if field.dataType.simpleString() != sql_type:
        cast_expr = strict_cast(
            field.name, sql_type, isinstance(field.dataType, FractionalType)
        )
        df = df.withColumn(field.name, expr(cast_expr))
    return df if field.name == name else df.withColumnRenamed(field.name, name)


def cast_id(df: DataFrame) -> DataFrame:
    """Cast the required `id` column to bigint."""
    return cast_key(df, require_field(df, "id"), "id", "bigint")


def parse_measures(df: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Convert existing measure columns to double, accepting decimal commas.

    Unparseable values become null. Numeric columns are only cast, so that range filters on them
    can be pushed down to the source.
    """
    fields = find_fields(df, (measure.name for measure in measures))
    renames = {field.name: name for name, field in fields.items() if field.name != name}
    cast_exprs, parse_exprs = {}, {}
    for name, field in fields.items():
        if not isinstance(field.dataType, NumericType):
            parse_exprs[name] = parse_decimal(f"string({quoted(name)})")
        elif field.dataType == FloatType():
            # Cast via string so that a float 0.1 becomes 0.1 rather than 0.10000000149.
            cast_exprs[name] = expr(f"double(string({quoted(name)}))")
        elif field.dataType != DoubleType():
            cast_exprs[name] = expr(f"double({quoted(name)})")
    df = df.withColumnsRenamed(renames) if renames else df
    df = df.withColumns(cast_exprs) if cast_exprs else df
    return with_columns_no_pushdown(df, parse_exprs) if parse_exprs else df


def add_missing_measures(
    df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Add any missing measure columns as null doubles."""
    fields = find_fields(df, (measure.name for measure in measures))
    missing_cols = [measure.name for measure in measures if measure.name not in fields]
    return df.selectExpr(
        "*", *(f"double(NULL) AS {quoted(name)}" for name in missing_cols)
    )


def conform_schema(df: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Ensure a bigint id and a double column per measure, keeping all rows and other columns."""
    return add_missing_measures(parse_measures(cast_id(df), measures), measures)


def filter_valid_rows(
    df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Drop conformed rows that have an out-of-bounds measure. Values are never clamped."""
    return df.filter(is_valid(measures))


def project_features(
    df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Select `id` and the measure columns, in order."""
    return df.selectExpr("id", *(quoted(measure.name) for measure in measures))


def clean(source_df: DataFrame, measures: Sequence[Measure] = MEASURES) -> DataFrame:
    """Return the valid source rows in the feature schema, in one pass without a shuffle."""
    # Spark cannot push null checks through a cast, so filter integer columns before casting.
    fields = find_fields(source_df, (measure.name for measure in measures))
    integer_cols = {
        name
        for name, field in fields.items()
        if isinstance(field.dataType, IntegralType)
    }
    if integer_cols:
        source_df = filter_valid_rows(
            source_df, [measure for measure in measures if measure.name in integer_cols]
        )
    return project_features(
        filter_valid_rows(conform_schema(source_df, measures), measures), measures
    )


def get_rejected_rows(
    source_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Return the rows that `clean` drops, with their original columns and values."""
    conformed_df = conform_schema(
        source_df.selectExpr("*", "struct(*) AS _typed"), measures
    )
    return conformed_df.filter(is_invalid(measures)).select("_typed.*")


def find_bound_violations(
    source_df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Return `id`, `name`, `measure`, `amount` and `reason` per product and violated bound."""

    def build_violation_expr(measure: Measure) -> str:
        value = quoted(measure.name)
        return (
            f"{value} AS amount, CASE WHEN isnan({value}) THEN 'nan' "
            f"WHEN {value} < {double_literal(measure.low)} THEN 'below' "
            f"WHEN {value} > {double_literal(measure.high)} THEN 'above' END AS reason"
        )

    name_expr = "name" if find_fields(source_df, ["name"]) else "string(NULL) AS name"
    rejected_df = conform_schema(source_df, measures).filter(is_invalid(measures))
    violation_exprs = {
        measure.name: build_violation_expr(measure) for measure in measures
    }
    return unpivot_fields(
        rejected_df, ["id", name_expr], "measure", violation_exprs
    ).filter("reason IS NOT NULL")
