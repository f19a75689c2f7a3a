"""Plans that run each preparation or publishing step in isolation on a full table."""

from pyspark.sql import DataFrame, SparkSession

from larder.frames import union_all
from larder.operators import cleaning, predictions
from larder.plans.trial import RUN_TIME, create_scratch_mart
from larder.schema import MEASURE_NAMES
from larder.sources.catalog import read_table, table_path
from larder.sources.files import (
    find_first_existing_path,
    read_snapshot,
    replace_snapshot,
)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature snapshot, inferring the schema from its files."""
    return read_snapshot(spark, table_path(data_dir, "product_features"))


def fallback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring input when only the last fallback (here `product_features`) exists."""
    mart = create_scratch_mart(spark, data_dir, sample="product_features")
    return read_snapshot(spark, find_first_existing_path(spark, mart.scoring_inputs))


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of `product_features` with the cleaned raw products and read it back."""
    path = create_scratch_mart(spark, data_dir).features
    replace_snapshot(read_table(spark, data_dir, "product_features"), path)
    replace_snapshot(cleaning.clean(read_table(spark, data_dir, "raw_products")), path)
    return read_snapshot(spark, path)


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the measure strings of every delivered edit as doubles, without range validation."""
    parsed = cleaning.parse_measures(read_table(spark, data_dir, "product_edits"))
    return parsed.select("edit_id", *MEASURE_NAMES)


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null column for each measure missing from the raw products."""
    return cleaning.add_missing_measures(read_table(spark, data_dir, "raw_products"))


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw products whose measures are all null or in range, with their original columns."""
    products = read_table(spark, data_dir, "raw_products")
    return cleaning.filter_valid_rows(cleaning.conform_schema(products)).select(
        *products.columns
    )


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all raw products, including invalid ones, to the feature schema."""
    return cleaning.project_features(
        cleaning.conform_schema(read_table(spark, data_dir, "raw_products"))
    )


def resolve_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending predictions, using their `prediction` column as `cluster`."""
    return predictions.resolve_cluster(
        read_table(spark, data_dir, "pending_predictions")
    )


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all history rows to the prediction schema."""
    return predictions.project_predictions(
        read_table(spark, data_dir, "prediction_history")
    )


def stamp_processed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same `processed_at` run timestamp to every pending prediction."""
    pending = read_table(spark, data_dir, "pending_predictions")
    return predictions.to_history_rows(
        predictions.project_predictions(pending), RUN_TIME
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count `n` for each refresh `stage`: raw, cleaned, pending and history."""
    products = read_table(spark, data_dir, "raw_products")
    stages = {
        "raw": products,
        "cleaned": cleaning.clean(products),
        "pending": read_table(spark, data_dir, "pending_predictions"),
        "history": read_table(spark, data_dir, "prediction_history"),
    }
    return union_all(
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS n")
        for stage, df in stages.items()
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five publishable predictions, ordered by id, as history rows."""
    publishable = predictions.get_publishable_rows(
        read_table(spark, data_dir, "pending_predictions")
    )
    return predictions.to_history_rows(publishable, RUN_TIME).orderBy("id").limit(5)
