"""Tests for writing and reading WARC files. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest

from larder.errors import StorageError
from larder.frames import create_local_df
from larder.llm.intake.warc import read_warc_chunks, summarise_records, write_warc
from larder.llm.intake.warc_format import read_chunks
from larder.llm.support import joins
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TABLES, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(fields: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_chunks_round_trip_payloads_with_running_digests(spark, tmp_path):
    pages = EDGE_CASE_TABLES["pages"]
    output_dir = str(tmp_path / "with space")
    options = {"min_revisit_bytes": 10**9, "chunk_bytes": 1_000, "file_bytes": 500}
    manifest_df = write_warc(
        create_local_df(spark, pages, PAGE_SCHEMA).coalesce(1), output_dir, **options
    )
    assert manifest_df.count() > 1
    assert sum(row.records for row in manifest_df.collect()) == len(pages)
    payloads = {}
    for chunk in (
        read_warc_chunks(spark, output_dir, chunk_bytes=7_777)
        .orderBy("chunk_no")
        .collect()
    ):
        accumulated = payloads[chunk.page_id] = (
            payloads.get(chunk.page_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 7_777
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(accumulated),
            sha1(accumulated),
        )
        assert chunk.is_last == (chunk.stated_digest == f"sha1:{sha1(accumulated)}")
        assert chunk.record_type == "response"
    assert payloads == {
        str(page_id): (html or "").encode() for page_id, _, html in pages
    }


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages_df = create_local_df(
        spark, [(n, "https://example.com/a b", "é") for n in (2, 1)], PAGE_SCHEMA
    )
    write_warc(
        pages_df.coalesce(1),
        str(tmp_path),
        captured_at=datetime(2031, 2, 3, tzinfo=UTC),
    )
    (warc_path,) = tmp_path.glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    header, _, body = decompressor.decompress(warc_path.read_bytes()).partition(
        b"\r\n\r\n"
    )
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2031-02-03T00:00:00Z")
    assert fields["WARC-Target-URI"] == "https://example.com/a%20b"
    assert body[int(fields["Content-Length"]) - 2 :] == "é\r\n\r\n".encode()
    revisit = gzip.decompress(decompressor.unused_data).decode()
    assert f"WARC-Refers-To: {fields['WARC-Record-ID']}" in revisit
    assert "é" not in revisit


@pytest.mark.parametrize("lookup_rows", [0, 100])
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, monkeypatch, lookup_rows
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", lookup_rows)
    rows = [
        (None, "u", "long"),
        (4, "u", "long"),
        (4, "u", "long"),
        (5, None, "x"),
        (6, None, "x"),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, PAGE_SCHEMA), "digest", "record", "payload"
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=2)
    records_df = summarise_records(read_warc_chunks(spark, str(tmp_path)))
    actual_df = records_df.select(
        "page_id", "record_type", "original_page_id", "payload_bytes"
    )
    assert collect_sorted_rows(actual_df) == [
        (None, "revisit", "4", 4),
        ("4", "response", None, 4),
        ("4", "revisit", "4", 4),
        ("5", "response", None, 1),
        ("6", "response", None, 1),
    ]
    assert records_df.filter("digest_ok").select("record_id").distinct().count() == 5


def test_orphan_files_and_incomplete_directories_are_not_read(spark, tmp_path):
    pages_df = create_local_df(spark, [(1, "u", "x")], PAGE_SCHEMA)
    write_warc(pages_df, str(tmp_path))
    (warc_path,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "orphan.warc.gz").write_bytes(warc_path.read_bytes())
    assert read_warc_chunks(spark, str(tmp_path)).count() == 1
    with pytest.raises(StorageError, match="not empty"):
        write_warc(pages_df, str(tmp_path))
    (tmp_path / "_manifest" / "_SUCCESS").unlink()
    with pytest.raises(StorageError, match="half-written"):
        read_warc_chunks(spark, str(tmp_path))


def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path):
    (tmp_path / "crawl 1").mkdir()
    valid_record = make_warc_record(
        f"warc-type: resource\r\nWARC-Payload-Digest:\r\n sha1:{sha1(b'notes')}",
        b"notes",
    )
    bad_digest_record = make_warc_record(
        f"WARC-Type: resource\r\nWARC-Payload-Digest: sha1:{sha1(b'x')}", b"forged"
    )
    dangling_revisit = make_warc_record(
        "WARC-Type: revisit\r\nWARC-Refers-To: <urn:elsewhere>", b""
    )
    (tmp_path / "crawl 1" / "a.warc").write_bytes(valid_record + bad_digest_record)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(dangling_revisit + make_warc_record("WARC-Type: warcinfo", b"a"))
    )
    records_df = summarise_records(read_warc_chunks(spark, str(tmp_path)))
    assert collect_sorted_rows(
        records_df.select("record_type", "payload_bytes", "digest_ok")
    ) == [
        ("resource", 5, True),
        ("resource", 6, False),
        ("revisit", None, None),
        ("warcinfo", 1, None),
    ]


@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
        make_warc_record("A: b", b"0123456789")[:-9],
    ],
)
def test_corrupt_archive_raises_storage_error(archive):
    with pytest.raises(StorageError):
        list(read_chunks(io.BytesIO(archive), 4))


def test_large_record_is_streamed_with_bounded_memory():
    compressed = gzip.compress(
        make_warc_record("WARC-Type: resource", bytes(64 << 20)), 1
    )
    tracemalloc.start()
    total_bytes = sum(
        len(row[3]) for row in read_chunks(gzip.open(io.BytesIO(compressed)), 1 << 16)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == 64 << 20
    assert peak_bytes < 2 << 20
