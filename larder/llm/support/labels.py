"""Prepare manual labels for training and calibration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from larder.llm.support.columns import sanitize_text


def in_first_fold(num_folds: int) -> Column:
    """Return a predicate for the first of `num_folds` folds, using a portable hash of `doc_id`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0


def get_consistent_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one `doc_id` and `label` row per document labelled 0 or 1, excluding conflicts."""
    valid_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return min_max_df.filter("label = top").drop("top")


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` labelled documents with their full text.

    The columns are `draw` (a pseudorandom sort key), `label` and `text`. If a `doc_id` has multiple
    texts, the lexicographically greatest is kept.
    """
    matched_df = get_consistent_labels(labels_df, label_col).join(
        docs_df.select("doc_id").distinct(), "doc_id"
    )
    sample_df = (
        matched_df.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.groupBy("draw", "label").agg(
        F.max(sanitize_text("text")).alias("text")
    )
