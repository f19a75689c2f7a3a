"""Read and write WARC archives as DataFrames of payload chunks.

Both reads and writes split payloads into rows keyed by record id and chunk number, so no Python
worker holds a whole record in memory and a record can exceed Spark's row size limit. On read, each
row carries the running length and SHA-1 of the payload; the last row has the final values.

An output folder contains `.warc.gz` files with one gzip member per record, and a Parquet table
`_manifest` listing the files written by successful tasks.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.errors import StorageError
from larder.llm.intake import warc_format
from larder.llm.support.columns import SLICE_BYTES, sanitize_text, iter_slice_bounds
from larder.llm.support.joins import join_lookup, join_salted
from larder.llm.support.staging import StageFn, checkpoint_to_parquet, staging
from larder.llm.support.task_files import create_file, open_file
from larder.sources.storage import Storage, join

CHUNK_BYTES = 64 << 10
_MANIFEST = "_manifest"
_GZIP_MAGIC = b"\x1f\x8b"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = 1 << 30,
    compression: int = 3,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest
    `page_id` becomes a response record and the rest become revisit records that refer to it. Each
    task rolls over to a new file after `file_bytes`. Returns the manifest, with columns `file`,
    `records` and `bytes`.

    A null `html` is written as an empty payload and a null `url` as `about:blank`. A null `page_id`
    sorts lowest. Duplicate rows each get their own record, one of which is the response. An empty
    input produces no archive files. Other columns are ignored.
    """
    spark = pages.sparkSession
    storage = Storage(spark)
    if storage.count(output_dir):
        raise StorageError(f"{output_dir} is not empty and is left as it is")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(
        storage.qualified(output_dir), warc_date, file_bytes, compression
    )
    with staging(spark, "warc") as stage:
        chunks = _chunk_payloads(
            _plan_records(pages, min_revisit_bytes, stage), chunk_bytes
        )
        manifest = chunks.mapInArrow(
            writer.write, "file string, records long, bytes long"
        )
        manifest.write.parquet(join(output_dir, _MANIFEST))
    return spark.read.parquet(join(output_dir, _MANIFEST))


def read_warc_chunks(
    spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream plain or gzipped archives into rows with at most `chunk_bytes` of payload each.

    The columns are `record_id`, `chunk_no`, `is_last`, `data`, `bytes_so_far` and `digest_so_far`,
    plus the record's `record_type`, `page_id`, `url`, `refers_to` and `stated_digest`. A record
    without a payload yields one empty chunk. A corrupt archive fails the job, and a partially
    written folder raises `StorageError`.
    """
    schema = StructType.fromDDL(warc_format.CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["uri"].to_pylist())
        for rows in _batch_rows(
            row for uri in uris for row in _read_file(uri, chunk_bytes)
        ):
            yield pa.RecordBatch.from_arrays(
                list(map(list, zip(*rows))), schema=arrow_schema
            )

    files = _list_files(spark, path)
    return files.repartition(max(files.count(), 1)).mapInArrow(read_partition, schema)


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Reduce `read_warc_chunks` output to one row per record, resolving revisits to originals.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `payload_bytes` and
    `payload_digest` (computed from the stored bytes), `original_page_id` for revisits, and
    `digest_ok`, which is null if the record declares no SHA-1. The resolved columns are null for a
    revisit whose original is missing from the input.
    """
    records = checkpoint_to_parquet(
        chunks.where("is_last").drop("data", "chunk_no", "is_last"), "warc-records"
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS refers_to",
        "page_id AS original_page_id",
        "bytes_so_far",
        "digest_so_far",
    ).dropDuplicates(["refers_to"])
    revisits = records.where(is_revisit).drop("bytes_so_far", "digest_so_far")
    resolved = join_salted(
        revisits.fillna({"refers_to": ""}), originals, "refers_to", "left"
    )
    stated_sha1_sql = (
        "nullif(regexp_extract(upper(stated_digest), '^SHA1:([A-Z2-7]{32})$'), '')"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "original_page_id",
        f"digest_so_far = {stated_sha1_sql} AS digest_ok",
    )


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, stage: StageFn
) -> DataFrame:
    """Assign record ids and set `original` on each revisit to the id of the record it refers to."""
    payload = sanitize_text("html").cast("binary")
    records = stage(
        pages.select("page_id", "url", payload.alias("payload")).selectExpr(
            "*",
            "monotonically_increasing_id() AS record",
            "length(payload) AS size",
            "unhex(sha1(payload)) AS digest",
        )
    )
    dedup_candidates = records.where(col("size") >= min_revisit_bytes)
    digest_groups = dedup_candidates.groupBy("digest").agg(
        expr("max(struct(page_id, record)).record AS original"),
        expr("count(*) AS copies"),
    )
    duplicate_digests = stage(digest_groups.where("copies > 1").drop("copies"))
    joined = join_lookup(records, duplicate_digests, "digest", "left")
    return joined.withColumn("original", expr("nullif(original, record)"))


def _chunk_payloads(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode each record into chunk rows. With no shuffle, they stay contiguous and ordered."""
    last_chunk_sql = (
        f"int(if(original IS NULL, greatest(size - 1, 0) DIV {chunk_bytes}, 0))"
    )
    return records.withColumn(
        "chunk_no", expr(f"explode(sequence(0, {last_chunk_sql}))")
    ).selectExpr(
        "record",
        "chunk_no",
        f"chunk_no = {last_chunk_sql} AS is_last",
        f"substring(payload, chunk_no * {chunk_bytes} + 1, if(original IS NULL, {chunk_bytes}, 0))"
        " AS data",
        "string(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "size",
        "digest",
        "original",
    )


class _WarcWriter:
    """Writes a task's chunk rows. File names are unique per attempt, so retries never collide."""

    def __init__(self, folder_uri: str, date: str, file_bytes: int, compression: int):
        self._folder_uri, self._date = folder_uri, date
        self._file_bytes = file_bytes
        self._compression = compression
        self._namespace = uuid.uuid4()

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row
            for batch in batches
            for start, stop in iter_slice_bounds(
                pc.binary_length(batch["data"]).to_numpy(), SLICE_BYTES
            )
            for row in batch[start:stop].to_pylist()
        )
        for first_chunk in chunks:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with create_file(join(self._folder_uri, file_name)) as file:
                n_records, n_bytes = self._fill(file, chain([first_chunk], chunks))
            yield pa.record_batch(
                {"file": [file_name], "records": [n_records], "bytes": [n_bytes]}
            )

    def _fill(self, file: pa.NativeFile, chunks: Iterable[dict]) -> tuple[int, int]:
        n_records = n_bytes = 0
        for chunk in chunks:
            if chunk["chunk_no"] == 0:
                compressor = zlib.compressobj(
                    self._compression, wbits=zlib.MAX_WBITS | 16
                )
                n_bytes += file.write(compressor.compress(self._head(chunk)))
            n_bytes += file.write(compressor.compress(chunk["data"]))
            if chunk["is_last"]:
                n_bytes += file.write(
                    compressor.compress(warc_format.RECORD_END) + compressor.flush()
                )
                n_records += 1
                if n_bytes >= self._file_bytes:
                    break
        return n_records, n_bytes

    def _head(self, chunk: dict) -> bytes:
        is_response = chunk["original"] is None
        fields = {
            "WARC-Type": "response" if is_response else "revisit",
            "WARC-Record-ID": self._record_id(chunk["record"]),
            "WARC-Date": self._date,
            "WARC-Target-URI": warc_format.escape_field(chunk["url"] or "about:blank"),
            "WARC-Payload-Digest": f"sha1:{warc_format.base32(chunk['digest'])}",
            "Page-ID": chunk["page_id"] and warc_format.escape_field(chunk["page_id"]),
        }
        if not is_response:
            fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
            fields["WARC-Refers-To"] = self._record_id(chunk["original"])
        return warc_format.build_record_header(fields, chunk["size"], is_response)

    def _record_id(self, record_no: int) -> str:
        return f"<{uuid.uuid5(self._namespace, str(record_no)).urn}>"


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each archive's `uri` from the manifest, or by listing `path` if there is none."""
    storage = Storage(spark)
    manifest_path = join(path, _MANIFEST)
    if not storage.is_folder(path) or not storage.exists(manifest_path):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(path)
        return files.select(col("path").alias("uri"))
    if not storage.exists(join(manifest_path, "_SUCCESS")):
        raise StorageError(
            f"{path} is half-written: its job is still running or has broken off"
        )
    folder_uri = lit(storage.qualified(path) + "/")
    return spark.read.parquet(manifest_path).select(
        concat(folder_uri, "file").alias("uri")
    )


def _read_file(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    with io.BufferedReader(open_file(uri), 1 << 20) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        yield from warc_format.read_chunks(stream, chunk_bytes)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group chunk rows into batches of about `SLICE_BYTES`, including per-row metadata overhead."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[3]) + 512
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
