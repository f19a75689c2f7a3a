"""Catalog of mart tables exported to a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from larder import schema
from larder.sources.storage import join

TABLE_SCHEMAS = {
    "raw_products": schema.RAW_SCHEMA,
    "product_edits": schema.EDIT_SCHEMA,
    "product_features": schema.FEATURE_SCHEMA,
    "product_vectors": schema.VECTOR_SCHEMA,
    "pending_predictions": schema.PENDING_SCHEMA,
    "prediction_history": schema.HISTORY_SCHEMA,
    "recent_history": schema.HISTORY_SCHEMA,
    "saved_models": schema.MODEL_TABLE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a Spark job for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
