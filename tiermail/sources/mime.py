"""Read and parse raw RFC 822 messages.

Spark has no MIME reader, so messages are parsed in Arrow batches with the standard library.
All downstream processing, including CSV parsing, runs in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from email import message_from_bytes
from email.errors import MessageError
from email.header import decode_header, make_header
from email.message import Message
from email.parser import BytesHeaderParser
from email.policy import Compat32
from email.utils import parseaddr

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from tiermail.errors import InputError
from tiermail.sources import schemas

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTS_TYPE = pa.list_(
    pa.struct(
        [
            ("content_type", pa.string()),
            ("filename", pa.string()),
            ("payload", pa.binary()),
        ]
    )
)
# Raised by the standard library parser on malicious headers, unknown charsets and deep nesting.
_PARSE_ERRORS = (MessageError, LookupError, RecursionError, TypeError, ValueError)


class _PlainHeaderPolicy(Compat32):
    """Email policy that unfolds header values and decodes raw 8-bit text as UTF-8."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        unfolded = value.replace("\r", "").replace("\n", "").strip()
        return unfolded.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def parse_mail(mail_df: DataFrame) -> DataFrame:
    """Replace the raw ``content`` column with the parsed ``mime_parts``.

    Parts are listed depth-first, including containers, with transfer-decoded payloads.
    ``mime_parts`` is null for messages that cannot be parsed.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_parse_parts(content.as_py()) for content in batch["content"]]
            yield batch.drop_columns("content").append_column(
                "mime_parts", pa.array(parts, _PARTS_TYPE)
            )

    template_df = mail_df.drop("content").withColumn(
        "mime_parts", lit(None).cast(schemas.MIME_PARTS_TYPE)
    )
    return mail_df.mapInArrow(parse_batches, template_df.schema)


def read_mail_files(spark: SparkSession, mail_dir: str) -> DataFrame:
    """Read ``<branch_id>/<mail_seq>.eml`` files into the ``inbox_mail`` schema.

    ``mail_seq`` must be unique across branches. File modification time is used as ``received_at``.
    A misnamed ``.eml`` file raises ``InputError``, because skipping it could empty a roster.
    """

    def add_header_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parser = BytesHeaderParser(policy=_PlainHeaderPolicy())
        for batch in batches:
            headers = [
                parser.parsebytes(content.as_py()) for content in batch["content"]
            ]
            senders = [
                parseaddr(header.get("From", ""))[1] or None for header in headers
            ]
            subjects = [
                _decode_mime_header(header.get("Subject")) for header in headers
            ]
            with_sender = batch.add_column(3, "sender", pa.array(senders, pa.string()))
            yield with_sender.add_column(4, "subject", pa.array(subjects, pa.string()))

    path_pattern = r"/(\d{1,18})/(\d{1,18})\.eml$"
    files_df = spark.read.load(
        mail_dir, "binaryFile", pathGlobFilter="*.eml", recursiveFileLookup=True
    )
    invalid_df = files_df.filter(~col("path").rlike(path_pattern))
    invalid_count, example = invalid_df.agg(count("*"), F.min("path")).first()
    if invalid_count:
        raise InputError(
            f"{invalid_count} mail file(s) are not named BRANCH/NUMBER.eml, first {example}"
        )
    mail_df = files_df.select(
        regexp_extract("path", path_pattern, 2).cast("bigint").alias("mail_seq"),
        regexp_extract("path", path_pattern, 1).cast("bigint").alias("branch_id"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )
    return mail_df.mapInArrow(add_header_columns, schemas.TABLE_SCHEMAS["inbox_mail"])


def _parse_parts(content: bytes | None) -> list[tuple] | None:
    if content is None:
        return None
    try:
        message = message_from_bytes(content, policy=_PlainHeaderPolicy())
        return [
            (part.get_content_type(), _get_filename(part), _get_payload(part))
            for part in message.walk()
        ]
    except _PARSE_ERRORS:
        return None


def _get_filename(part: Message) -> str | None:
    filename = part.get_filename()
    return filename and _sanitize_surrogates(filename)


def _get_payload(part: Message) -> bytes | None:
    is_container = part.get_content_maintype() in ("multipart", "message")
    return None if is_container else part.get_payload(decode=True)


def _decode_mime_header(header: str | None) -> str | None:
    try:
        return header and _sanitize_surrogates(str(make_header(decode_header(header))))
    except _PARSE_ERRORS:
        return header


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which some charsets produce but UTF-8 columns cannot store."""
    return text.encode("utf-8", "replace").decode()
