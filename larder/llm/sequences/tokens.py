"""Encode token ids as little-endian binary that Spark can natively slice, concat and checksum."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.sequences.encoder import Encoder, TokenFormat
from larder.llm.support.columns import (
    SLICE_BYTES,
    sanitize_text,
    map_texts,
    share,
    iter_text_slices,
)


def chunk_documents(
    docs_df: DataFrame, token_format: TokenFormat, max_tokens: int
) -> DataFrame:
    """Tokenize full documents and split those longer than `max_tokens` into chunks.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `token_ids`. Every chunk except a document's last has `max_tokens` tokens. Does not
    shuffle.

    Null or empty text yields only the end-of-document token. Rows with a null or duplicate `doc_id`
    are processed normally. Columns other than `doc_id` and `text` are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    encoder = share(docs_df.sparkSession, Encoder(token_format))
    token_ids = map_texts(lambda texts: encoder.value.encode(texts), "text", "binary")
    chunk_bytes = max_tokens * token_format.id_bytes
    chunks_df = docs_df.select("doc_id", token_ids.alias("ids")).withColumn(
        "piece", expr(f"explode(sequence(0, int((length(ids) - 1) DIV {chunk_bytes})))")
    )
    start = col("piece").cast("long") * max_tokens
    remaining_tokens = expr(f"length(ids) DIV {token_format.id_bytes}") - start
    return chunks_df.select(
        "doc_id",
        "piece",
        start.alias("start"),
        least(remaining_tokens, lit(max_tokens)).alias("length"),
        substring("ids", col("piece") * chunk_bytes + 1, chunk_bytes).alias(
            "token_ids"
        ),
    )


def pack_documents(
    docs_df: DataFrame, token_format: TokenFormat, length: int
) -> DataFrame:
    """Tokenize full documents and pack them into sequences of `length` tokens without a shuffle.

    Returns `token_ids`, `doc_ids` (the documents in the sequence, in order) and `first_start` (the
    token offset in the first document where the sequence begins). The last sequence of each
    partition may be shorter. Nulls, empty text and duplicates are handled as in `chunk_documents`.
    """
    if length < 1:
        raise ValueError("length must be positive")
    encoder = share(docs_df.sparkSession, Encoder(token_format))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            _pack_sequences(tokenize(batches), length, token_format.id_bytes),
            rows_per_batch,
        ):
            yield pa.RecordBatch.from_arrays(
                list(map(list, zip(*rows))), schema=arrow_schema
            )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            encoded_slices = map(encoder.value.encode, iter_text_slices(batch["text"]))
            token_ids = (
                ids for encoded in encoded_slices for ids in encoded.to_pylist()
            )
            yield from zip(batch["doc_id"].to_pylist(), token_ids, strict=True)

    id_type = docs_df.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"token_ids binary, doc_ids array<{id_type}>, first_start long"
    )
    arrow_schema = to_arrow_schema(schema)
    rows_per_batch = SLICE_BYTES // (length * token_format.id_bytes) + 1
    return docs_df.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        pack, schema
    )


def _pack_sequences(
    documents: Iterator[tuple], length: int, id_bytes: int
) -> Iterator[tuple]:
    buffer, doc_ids, first_start = bytearray(), [], 0
    for doc_id, token_ids in documents:
        byte_offset = 0
        while byte_offset < len(token_ids):
            if not buffer:
                first_start = byte_offset // id_bytes
            chunk = token_ids[
                byte_offset : byte_offset + length * id_bytes - len(buffer)
            ]
            buffer += chunk
            byte_offset += len(chunk)
            doc_ids.append(doc_id)
            if len(buffer) == length * id_bytes:
                yield bytes(buffer), doc_ids, first_start
                buffer, doc_ids = bytearray(), []
    if buffer:
        yield bytes(buffer), doc_ids, first_start
