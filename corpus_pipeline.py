"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages except the last filter rows without modifying them.

Texts are evaluated without truncation. Extra columns pass through regardless of name, nulls in
columns other than `text` never cause a row to be dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from larder.llm import plans
from larder.llm.duplicates.near_duplicates import drop_near_duplicates
from larder.llm.filters.decontamination import find_benchmark_passages
from larder.llm.filters.lexicon_learning import learn_lexicon
from larder.llm.filters.quality_rules import apply_rules, calibrate_rules
from larder.llm.filters.text_counts import with_text_counts
from larder.llm.filters.toxicity import score_toxicity
from larder.llm.sequences.packing import pack_pieces
from larder.llm.sequences.tokens import chunk_documents
from larder.llm.support.staging import checkpoint_to_parquet, staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels.

    Scores at or above `TOXICITY_THRESHOLD` are toxic. Null and empty texts have no toxic terms.
    Duplicate rows are either all kept or all dropped.
    """
    lexicon = learn_lexicon(docs, plans.training_labels(spark, sf_dir))
    scored_df = score_toxicity(_wrap_documents(docs, "text"), lexicon)
    return scored_df.filter(col("toxicity") < plans.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule for their language.

    Values equal to a threshold pass. Null and empty texts are dropped. Duplicate rows are either
    all kept or all dropped.
    """
    counts_df = with_text_counts(_wrap_documents(docs, "doc_id", "lang", "text"))
    calibration = calibrate_rules(counts_df, plans.read_table(spark, sf_dir, "labels"))
    return apply_rules(counts_df, calibration).filter("kept").select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80 percent of their five-word shingles.

    Keeps the smallest ID in each group and one copy of any duplicate row. Null and empty texts are
    never grouped.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark_df = plans.read_table(spark, sf_dir, "benchmark")
    hit_counts_df = find_benchmark_passages(_wrap_documents(docs, "text"), benchmark_df)
    return hit_counts_df.filter("n_hit = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence.

    A null or empty text yields one chunk containing only the end-of-document token. Duplicate rows
    are packed separately.
    """
    chunks = chunk_documents(docs, plans.token_format(), plans.SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("token_ids")), plans.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the session's shared directory and read back by
    the next stage.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with staging(spark, "pipeline") as materialize:
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(last_stage(spark, docs, sf_dir), last_name)


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the full row in `document` to avoid output name collisions."""
    return docs.select(*input_cols, struct("*").alias("document"))
