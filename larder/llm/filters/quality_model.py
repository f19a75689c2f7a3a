"""A language-agnostic quality classifier that operates on raw bytes and needs no tokenizer."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from larder.llm.filters.byte_network import ByteNetwork, fit_network
from larder.llm.support.columns import map_texts
from larder.llm.support.labels import sample_labelled_documents
from larder.llm.support.staging import staging


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = 4_000,
    max_bytes: int = 32 << 20,
    **fit_kwargs,
) -> ByteNetwork:
    """Fit the network on a random sample of labelled documents, where label 1 means good quality.

    The sample contains full texts, is capped at `max_rows` rows and `max_bytes` in total, and does
    not depend on partitioning. `fit_kwargs` is forwarded to `fit_network`.

    Rows with a missing id, a missing label or conflicting labels are excluded, and null texts are
    treated as empty. With no labelled rows, the model predicts 0.5 for every text.
    """
    with staging(documents.sparkSession, "quality-sample") as store:
        sample = store(sample_labelled_documents(documents, labels, label, max_rows))
        excluded_keys, remaining_bytes = [], max_bytes
        for sample_key, size in sorted(
            sample.select("draw", octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                excluded_keys.append(sample_key)
        training_data = (
            sample.filter(~col("draw").isin(excluded_keys)).toArrow().sort_by("draw")
        )
    texts = training_data["text"].cast(pa.binary()).to_pylist()
    return fit_network(texts, training_data["label"].to_numpy(), **fit_kwargs)


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `quality_score`, the probability that the full `text` is good, without a shuffle.

    Null texts are scored as empty. All rows, including duplicates, are kept and scored on their
    text alone. An existing `quality_score` is replaced. An empty input returns an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts.cast(pa.binary()).to_pylist()))

    return documents.withColumn(
        "quality_score", map_texts(score_batch, "text", "double")
    )
