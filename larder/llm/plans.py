"""Plans that run each corpus operator on a full table, as functions of `(spark, data_dir)`.

`data_dir` contains `documents`, `pages`, `benchmark` and `labels`, each as `<name>.parquet`. Plans
write files only to the session's shared folder, never to `data_dir`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, crc32, sort_array

from larder.llm.duplicates.near_duplicates import find_near_duplicates
from larder.llm.filters.decontamination import find_benchmark_passages
from larder.llm.filters.lexicon_learning import learn_lexicon
from larder.llm.filters.quality_model import score_quality, train_quality_model
from larder.llm.filters.quality_rules import apply_rules, calibrate_rules
from larder.llm.filters.text_counts import COUNT_COLUMNS, with_text_counts
from larder.llm.filters.toxicity import score_toxicity
from larder.llm.intake.licences import scan_licences
from larder.llm.intake.main_text import extract_main_text
from larder.llm.intake.warc import read_warc_chunks, summarise_records, write_warc
from larder.llm.sequences.encoder import TokenFormat
from larder.llm.sequences.packing import pack_pieces
from larder.llm.sequences.shards import read_index, read_shards, write_shards
from larder.llm.sequences.tokens import pack_documents, chunk_documents
from larder.llm.support.labels import in_first_fold
from larder.llm.support.staging import checkpoint_to_parquet
from larder.sources.catalog import table_path
from larder.sources.storage import scratch_folder

SEQUENCE_TOKENS = 4_096
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Number of label folds. One fold is held out from classifier training for evaluation.
_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_first_fold(_FOLDS))


def token_format(tokenizer_dir: str | None = None, id_bytes: int = 4) -> TokenFormat:
    """Return the word-level BPE `TokenFormat`. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError("set TOKENIZER_DIR to the folder that holds word_bpe_49k.json")
    return TokenFormat(
        os.path.join(resolved_dir, "word_bpe_49k.json"), end_id=1, id_bytes=id_bytes
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licence", "dice", "licence_matches")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    with_passages = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_compact(col("passages.item_id").cast("array<string>"))
    return with_passages.withColumn(
        "items", sort_array(array_distinct(item_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(documents, training_labels(spark, data_dir))
    return _build_predictions(
        score_toxicity(documents, lexicon), "toxicity", TOXICITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of every document chunk."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), token_format(), SEQUENCE_TOKENS
    )
    with_checksums = chunks.withColumn("ids_crc32", crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, shingle_words=3, percent=85)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards; return each slot's documents and read-back checksum."""
    token_fmt = token_format(id_bytes=2)
    output_dir = scratch_folder(spark, "shards")
    documents = read_table(spark, data_dir, "documents")
    write_shards(
        pack_documents(documents, token_fmt, SEQUENCE_TOKENS),
        output_dir,
        key="epoch-0",
        length=SEQUENCE_TOKENS,
        id_bytes=token_fmt.id_bytes,
        pad_id=token_fmt.end_id,
        shard_sequences=4_096,
    )
    checksums = read_shards(spark, output_dir).select(
        "slot", crc32("token_ids").alias("slot_crc32")
    )
    return (
        read_index(spark, output_dir)
        .join(checksums, "slot")
        .select(
            "slot",
            "shard",
            "byte_offset",
            "n_tokens",
            "doc_ids",
            "first_start",
            "slot_crc32",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a neural network fitted on the training labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, training_labels(spark, data_dir))
    return _build_predictions(
        score_quality(documents, model), "quality_score", QUALITY_THRESHOLD
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, deduplicating payloads, then read back and summarise the records."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = scratch_folder(spark, "archive")
    write_warc(pages, output_dir)
    id_type = pages.schema["page_id"].dataType
    return summarise_records(read_warc_chunks(spark, output_dir)).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original_page_id").cast(id_type).alias("refers_to"),
        "digest_ok",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language's calibrated thresholds."""
    with_counts = with_text_counts(read_table(spark, data_dir, "documents"))
    counts = checkpoint_to_parquet(
        with_counts.select("doc_id", "lang", *COUNT_COLUMNS), "text-counts"
    )
    results = apply_rules(
        counts, calibrate_rules(counts, read_table(spark, data_dir, "labels"))
    )
    return results.select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept", "broken_rules"
    )


PLANS = (
    warc_round_trip,
    main_text,
    licence_scan,
    toxicity_scores,
    quality_rules,
    quality_scores,
    benchmark_overlap,
    near_duplicates,
    packed_pieces,
    training_shards,
)


def _build_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        in_first_fold(_FOLDS).alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
