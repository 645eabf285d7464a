"""Read and write WARC 1.1 records and files.

A records DataFrame has two binary columns. ``head`` is everything before the payload: the WARC
header and, if the record contains an HTTP message, the HTTP header. ``payload`` is the rest of the
record's block. Concatenating them with the trailing blank lines reproduces the record exactly.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallhouse.llm.words import SLICE_BYTES

LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN_PREFIX = "urn:page:"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.I | re.M
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.I | re.M
)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(LINE_END, F.lit(first_line), *lines, F.lit(LINE_END))


def _format_record_id(page_id: Column) -> Column:
    page_id_str = F.coalesce(page_id.cast("string"), F.lit("unknown"))
    return F.concat(F.lit(f"<{_PAGE_URN_PREFIX}"), page_id_str, F.lit(">"))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a :func:`build_record_head` record id; null for any other id."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN_PREFIX}(.*)>$", 1).try_cast(
        "long"
    )


def build_record_head(
    page_id: Column,
    url: Column,
    payload_bytes: Column,
    payload_sha1: Column,
    refers_to: Column,
    fetched_at: datetime,
) -> Column:
    """Build the head of a response record, or of a revisit record if ``refers_to`` has a page id.

    Line breaks in the URL are percent-encoded to prevent header injection.
    """
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": payload_bytes,
        },
    )
    target_uri = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    is_revisit = refers_to.isNotNull()
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": _format_record_id(page_id),
            "WARC-Date": F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": F.coalesce(target_uri, F.lit("about:blank")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _format_record_id(refers_to)),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_sha1),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(payload_bytes),
        },
    )
    return F.concat(warc_header, http_header).cast("binary")


def extract_header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field's value by case-insensitive name; null if it is missing."""
    header = F.substring_index(head.cast("string"), BLANK_LINE.decode(), 1)
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.get(F.regexp_extract_all(header, F.lit(pattern), 1), 0)


def serialise_record() -> Column:
    """Serialise the ``head`` and ``payload`` columns into a complete record."""
    return F.concat("head", "payload", F.lit(BLANK_LINE))


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield the head and payload of each record in a stream. Raise ``ValueError`` if malformed."""
    while first_line := stream.readline():
        lines = [first_line]
        if not first_line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its WARC version")
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_header)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError("a record is cut off, or longer than its Content-Length")
        http_header, separator, payload = b"", b"", block
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header):
            http_header, separator, payload = block.partition(BLANK_LINE)
        yield warc_header + http_header + separator, payload


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    heads, payloads, buffered_bytes = [], [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            content = content.as_py()
            stream = io.BytesIO(content)
            try:
                for head, payload in split_records(
                    gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream
                ):
                    heads.append(head)
                    payloads.append(payload)
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.record_batch({"head": heads, "payload": payloads})
                        heads, payloads, buffered_bytes = [], [], 0
            except (ValueError, EOFError, OSError) as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error
    if heads:
        yield pa.record_batch({"head": heads, "payload": payloads})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at ``path``. A corrupt file fails the job.

    Each task loads the raw bytes of one file at a time, which Spark limits to 2 GB, and
    decompresses and parses them record by record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "head binary, payload binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to the new directory ``path``, as one WARC file per partition."""
    # The text writer passes bytes through unchanged, and lineSep supplies the record terminator.
    unterminated = records.select(F.concat("head", "payload").cast("string"))
    unterminated.write.text(path, compression=compression, lineSep=BLANK_LINE.decode())
