"""Column expressions and file I/O for WARC 1.1 records (ISO 28500).

A record is stored as raw bytes, without the two CRLFs that follow it in a file. Its head is
everything before the payload: the WARC header and, for an HTTP message, the HTTP header.
"""

import gzip
import re
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    least,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    substring,
    substring_index,
    translate,
    when,
)

from tiermail.llm.columns import let
from tiermail.llm.workers import SLICE_SIZE

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def build_response_head(
    fields: dict[str, Column], payload_length: Column, is_revisit: Column
) -> Column:
    """Build the head of an HTML response record, or of a revisit record, which omits the payload.

    ``fields`` holds additional WARC fields. Null values are omitted and line breaks are escaped.
    """
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_length,
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        **fields,
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_length),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def extract_header(record: Column) -> Column:
    """Return a record's WARC header as a string."""
    return substring_index(record.cast("string"), BLANK_LINE, 1)


def field(header: Column, name: str) -> Column:
    """Return the first line of a header field's value, or null if it is missing or empty."""
    value = regexp_extract(header, rf"\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def head_length(record: Column) -> Column:
    """Return the number of bytes before a record's payload."""
    header = extract_header(record)
    is_http = lower(field(header, "Content-Type")).startswith("application/http")
    head = when(is_http, substring_index(record.cast("string"), BLANK_LINE, 2))
    return least(octet_length(head.otherwise(header)) + len(BLANK_LINE), length(record))


def sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 payload digest used by WARC tools, without the ``sha1:`` prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return concat(*[lpad(group, 8, "0") for group in groups])

    return translate(let(sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS)


def write_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one WARC file per task."""
    raw_records = records.select(col("record").cast("string")).dropna()
    raw_records.write.text(path, compression=compression, lineSep=BLANK_LINE)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of plain or gzipped WARC files into a ``record`` column.

    A corrupt file raises an error. Each task holds one file in memory at a time, in its on-disk
    form. Spark's ``binaryFile`` source supports files of up to 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = BytesIO(content)
            is_gzipped = content.startswith(_GZIP_MAGIC)
            yield from _batch_records(
                _iter_records(gzip.open(stream) if is_gzipped else stream)
            )

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(parse_files, "record binary")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    def format_field(name: str, value: Column) -> Column:
        escaped = value.cast("string")
        for character in LINE_END:
            escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
        return concat(lit(f"{name}: "), escaped)

    lines = [format_field(name, value) for name, value in fields.items()]
    return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while header := stream.readline():
        if not header.strip():
            continue
        while (line := stream.readline()).strip():
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError("A WARC file holds something other than records")
        block = stream.read(int(length_match[1]))
        if not line or len(block) < int(length_match[1]):
            raise ValueError("A WARC file ends inside a record")
        yield header + line + block


def _batch_records(records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= SLICE_SIZE:
            yield pa.record_batch({"record": batch})
            batch, size = [], 0
    if batch:
        yield pa.record_batch({"record": batch})
