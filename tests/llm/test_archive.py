"""Byte-exact round-trip tests for WARC files and the content-addressed archive."""

import gzip
import hashlib
import io
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallhouse.llm import queries, warc
from stallhouse.llm.archive import Archive
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.building import SCHEMAS, with_conflicting_columns, write_corpus


def make_warc_record(record_type: bytes, block: bytes, headers: bytes = b"") -> bytes:
    length_header = b"content-length:  %d \r\n\r\n" % len(block)
    return (
        b"WARC/1.0\r\nWARC-Type: "
        + record_type
        + b"\r\n"
        + headers
        + length_header
        + block
        + b"\r\n\r\n"
    )


# Synthetic records with unusual headers and payloads that mimic WARC record boundaries.
HTTP_CONTENT_TYPE_HEADER = b"Content-Type: application/http;msgtype=response\r\n"
BINARY_PAYLOAD = bytes(range(256)) * 8 + b"\r\n\r\nWARC/1.0\r\n"
WARC_RECORDS = [
    make_warc_record(
        b"warcinfo", b"software: none\r\n", b"X-Folded: caf\xe9\r\n  continued\r\n"
    ),
    make_warc_record(
        b"response",
        b"HTTP/1.1 200 OK\r\nDate: Monday\r\n\r\n" + BINARY_PAYLOAD,
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_warc_record(
        b"response",
        b"HTTP/1.1 200 OK\r\nDate: Tuesday\r\n\r\n" + BINARY_PAYLOAD,
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_warc_record(
        b"response", b"HTTP/1.1 204 without an end", HTTP_CONTENT_TYPE_HEADER
    ),
    *[make_warc_record(b"resource", b"")] * 2,
]


def split(content: bytes) -> list[bytes]:
    return [
        b"".join(parts) + b"\r\n\r\n"
        for parts in warc.split_records(io.BytesIO(content))
    ]


def export_and_read_records(archive: Archive, output_dir: Path) -> list[bytes]:
    warc.write_warc(archive.records(), str(output_dir))
    return split(
        b"".join(gzip.decompress(file.read_bytes()) for file in output_dir.glob("*.gz"))
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path
):
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "plain.warc").write_bytes(b"".join(WARC_RECORDS[:2]))
    (crawl_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, WARC_RECORDS[2:]))
    )
    archive = Archive(spark, tmp_path / "archive")
    archive.store_records(warc.read_warc(spark, str(crawl_dir)))
    assert sorted(export_and_read_records(archive, tmp_path / "again")) == sorted(
        WARC_RECORDS
    )
    payloads = pq.read_table(tmp_path / "archive" / "payloads")["content"].to_pylist()
    assert sorted(payloads) == [b"", BINARY_PAYLOAD, b"software: none\r\n"]


@pytest.mark.parametrize(
    "damaged", [WARC_RECORDS[1][:-9], b"HTTP" + WARC_RECORDS[0], b"WARC/1.1\r\n\r\n"]
)
def test_malformed_warc_raises_value_error(damaged):
    with pytest.raises(ValueError):
        split(damaged)


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>" * 400_000
    pages = [
        *((page_id, "http://a.org/", large_html) for page_id in (3, 10, 10, -2, None)),
        *((page_id, None, small_html) for page_id in (4, 5)),
        (6, "http://a.org/\r\nWARC-Refers-To: <urn:page:1>\r\n\r\n", None),
        (7, "", ""),
        (8, "http://é.org/", huge_html),
    ]
    revisits = {3: 10, -2: 10, None: 10}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            revisits.get(page_id),
        )
        for page_id, _, html in pages
        for payload, record_type in [
            ((html or "").encode(), "revisit" if page_id in revisits else "response")
        ]
    ]
    archived_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=pages))
    assert_rows(
        archived_df,
        "page_id payload_bytes payload_digest record_type refers_to",
        expected,
    )

    archive = Archive(spark, tmp_path / "archive")
    pages_df = with_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages))
    archive.store_pages(pages_df, datetime(2025, 7, 1))
    records = export_and_read_records(archive, tmp_path / "export")
    assert len(records) == len(pages)
    assert sum(large_html.encode() in record for record in records) == 2


@pytest.mark.parametrize("content, problem", [([b"other"], "damaged"), ([], "missing")])
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, content, problem):
    # A synthetic archive, deliberately corrupted.
    digest = [hashlib.sha256(b"original").digest()]
    headers = pa.table({"head": [b""], "digest": digest, "embedded": [True]})
    pq.write_table(headers, tmp_path / "heads")
    payloads = pa.table({"digest": digest, "content": [b"other"]}).slice(
        0, len(content)
    )
    pq.write_table(payloads, tmp_path / "payloads")
    with pytest.raises(Exception, match=f"{digest[0].hex()} is {problem}"):
        Archive(spark, tmp_path).records().collect()
