"""Data quality reports for the edit log and profiling of the feature snapshot."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import profiling, quality
from larder.sources.catalog import read_table


def measure_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, in-bounds, out-of-bounds and repaired values per measure."""
    return quality.count_parse_outcomes(read_table(spark, data_dir, "product_edits"))


def unreadable_values_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's 20 most frequent unparseable values, which cleaning sets to null."""
    return quality.find_top_unparseable_values(
        read_table(spark, data_dir, "product_edits")
    )


def brand_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each brand's edits rejected during cleaning."""
    return quality.compute_reject_rates_by_brand(
        read_table(spark, data_dir, "product_edits")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each month's edits from the snapshot, as a signal for retraining."""
    features_df = read_table(spark, data_dir, "product_features")
    return quality.compute_monthly_drift(
        read_table(spark, data_dir, "product_edits"), features_df
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, range, mean, standard deviation and exact median per snapshot measure."""
    return profiling.profile(read_table(spark, data_dir, "product_features"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures to identify redundant model inputs."""
    return profiling.compute_correlations(
        read_table(spark, data_dir, "product_features")
    )
