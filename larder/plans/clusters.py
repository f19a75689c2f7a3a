"""Cluster analysis and evaluation of saved models. Plans use the full model unless noted."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import clusters, evaluation
from larder.operators.edits import compute_category_totals
from larder.operators.neighbours import find_nearest_neighbours
from larder.plans.trial import (
    FULL_MODEL,
    load_features_and_model,
    load_saved_model,
    load_staged_models,
)
from larder.sources.catalog import read_table


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the nutrition measures for each cluster."""
    return clusters.profile_clusters(*load_features_and_model(spark, data_dir))


def approx_cluster_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles per cluster and measure."""
    return clusters.estimate_quantiles(*load_features_and_model(spark, data_dir))


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products closest to each cluster centroid, with their names."""
    products_df = read_table(spark, data_dir, "raw_products")
    return clusters.find_exemplars(
        *load_features_and_model(spark, data_dir), products_df
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are within bounds but unusually far from their cluster centroid."""
    return clusters.find_outliers(*load_features_and_model(spark, data_dir))


def category_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by the category and cluster of their latest valid edit, with subtotals."""
    edits_df = read_table(spark, data_dir, "product_edits")
    return compute_category_totals(
        edits_df, load_saved_model(spark, data_dir, FULL_MODEL)
    )


def missing_measure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by missing-value pattern and the cluster assigned after imputation."""
    return clusters.count_missing_patterns(*load_features_and_model(spark, data_dir))


def missing_measure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how assignments change when scoring with only the raw table's three measures."""
    return clusters.compute_feature_subset_impact(
        *load_features_and_model(spark, data_dir)
    )


def fill_measures_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the snapshot with the means of each product's cluster."""
    return clusters.impute_cluster_means(*load_features_and_model(spark, data_dir))


def principal_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's cluster and two-dimensional PCA projection."""
    return clusters.compute_pca_projection(*load_features_and_model(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each product with no missing measures."""
    return find_nearest_neighbours(*load_features_and_model(spark, data_dir))


def model_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's silhouette score using all products."""
    return evaluation.silhouette(*load_features_and_model(spark, data_dir))


def model_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost of each saved staged model on the snapshot."""
    features_df = read_table(spark, data_dir, "product_features")
    return evaluation.costs(features_df, load_staged_models(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering agreement between each pair of saved staged models."""
    features_df = read_table(spark, data_dir, "product_features")
    return evaluation.compute_model_agreement(
        features_df, load_staged_models(spark, data_dir)
    )
