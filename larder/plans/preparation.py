"""Plans that build and maintain the feature snapshot."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.incremental import FeatureTable
from larder.jobs.prepare import prepare, prepare_together, quarantine_rejected
from larder.operators.cleaning import clean
from larder.operators.edits import IS_LATE
from larder.operators.snapshots import diff_snapshots
from larder.plans.trial import create_scratch_mart
from larder.schema import FEATURE_SCHEMA
from larder.sources.catalog import read_table, table_path
from larder.sources.files import read_snapshot
from larder.sources.storage import scratch_folder


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a feature snapshot of the raw products that are within bounds."""
    return _prepare_from_table(spark, data_dir, "raw_products")


def prepare_features_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a feature snapshot parsed from the edit log's user-entered text.

    Duplicates and null ids are preserved.
    """
    return _prepare_from_table(spark, data_dir, "product_edits")


def prepare_mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three sources with different schemas into one snapshot.

    Returns the number of rows read, rows written and non-null values per source.
    """
    tables = ("raw_products", "product_edits", "product_features")
    sources = {
        table: read_snapshot(spark, table_path(data_dir, table)) for table in tables
    }
    return prepare_together(
        spark, sources, create_scratch_mart(spark, data_dir).features
    )


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return each bound violation in the raw products, with its value and reason."""
    return quarantine_rejected(
        spark, create_scratch_mart(spark, data_dir, raw_products="raw_products")
    )


def feature_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a refresh would add, remove or change in the feature snapshot."""
    new_df = clean(read_table(spark, data_dir, "raw_products"))
    return diff_snapshots(read_table(spark, data_dir, "product_features"), new_df)


def upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert on-time edits, then late-arriving edits, into the feature table.

    Returns the merged table with the id of each product's latest valid edit.
    """
    table = FeatureTable(spark, scratch_folder(spark, "features"))
    table.start_from(read_table(spark, data_dir, "product_features"))
    edits_df = read_table(spark, data_dir, "product_edits")
    table.merge_edits(edits_df.filter(f"NOT {IS_LATE}"))
    table.merge_edits(edits_df.filter(IS_LATE))
    return table.read().drop("edited_at")


def _prepare_from_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    mart = create_scratch_mart(spark, data_dir, raw_products=table)
    prepare(spark, mart)
    return read_snapshot(spark, mart.features, FEATURE_SCHEMA)
