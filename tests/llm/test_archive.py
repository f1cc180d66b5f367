"""Test archive round trips, payload deduplication and corruption detection on synthetic data."""

from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.llm.corpus import (
    PAGES_SCHEMA,
    assert_native_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, frame, get_physical_plan, rows
from tiermail.errors import StorageError
from tiermail.llm import archive, jobs, warc

LONG_HTML = f"<p>{generate_text(1, 200_000)}</p>"
NESTED_WARC_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00"
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (-3, "http://b.example/\r\nWARC-Type: forged\r\n\r\n", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://c.example/é", NESTED_WARC_PAYLOAD),
    (9, "http://c.example/é", NESTED_WARC_PAYLOAD),
    (None, "http://d.example/", "only without id"),
    (11, "http://e.example/", LONG_HTML),
    (10, "http://e.example/", LONG_HTML),
]


def parse_warc_record(record):
    header, block = record.split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert int(fields["Content-Length"]) == len(block)
    return fields, block.split(b"\r\n\r\n", 1)[1]


@pytest.mark.parametrize(
    "min_bytes, small_copies", [(0, [-3, -3, 7]), (100, [None] * 3)]
)
def test_archives_pages_as_valid_response_and_revisit_records(
    large_spark, tmp_path, min_bytes, small_copies
):
    pages = add_conflicting_columns(frame(large_spark, PAGES_SCHEMA, EDGE_CASE_PAGES))
    archive.archive_pages(pages, str(tmp_path / "it's here"), min_bytes)

    actual = []
    for record, payload in rows(
        archive.read_archive(large_spark, str(tmp_path / "it's here"))
    ):
        fields, body = parse_warc_record(record)
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
        refers_to = fields.get("WARC-Refers-To")
        assert fields["WARC-Type"] == ("revisit" if refers_to else "response")
        assert body == (b"" if refers_to else payload)
        actual.append((fields["WARC-Record-ID"], payload, refers_to))

    def format_urn(page_id):
        return f"<urn:page:{'' if page_id is None else page_id}>"

    page_5_ref, null_id_ref, page_8_ref = small_copies
    expected_refs = [
        page_5_ref,
        None,
        null_id_ref,
        None,
        page_8_ref,
        None,
        None,
        None,
        10,
        None,
    ]
    assert_rows_equal(
        actual,
        [
            (
                format_urn(page_id),
                (html or "").encode(),
                refers_to and format_urn(refers_to),
            )
            for (page_id, _, html), refers_to in zip(EDGE_CASE_PAGES, expected_refs)
        ],
    )
    assert pq.read_table(tmp_path / "it's here" / "payloads").num_rows == 5


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip_through_warc_files_and_archive_is_lossless(
    spark, tmp_path, compression
):
    def make_record(content_type, block):
        header = f"WARC/1.0\r\nwarc-type:  x\r\nCONTENT-TYPE:{content_type}\r\nContent-Length: {len(block)}"
        return header.encode() + b"\r\nNote: \xff\r\n\r\n" + block

    binary = bytes(range(256)) + b"\r\n\r\n"
    records = [
        make_record(
            "application/http", b"HTTP/1.1 200 OK\r\nServer: \xe9\r\n\r\n" + binary
        ),
        make_record("Application/HTTP", b"HTTP/1.0 404 Gone\r\n\r\n" + binary),
        make_record("image/png", binary),
        make_record("image/png", binary),
        make_record("application/http", b"no header end"),
        make_record("text/plain", b""),
    ]
    records_df = frame(
        spark, "record BINARY", [(record,) for record in [*records, None]]
    )
    warc.write_files(records_df.repartition(2), str(tmp_path / "files"), compression)
    malformed_df = frame(spark, "record BINARY", [(b"not a record",), (b"",), (None,)])

    combined_df = warc.read_files(spark, str(tmp_path / "files")).union(malformed_df)
    archive.archive_records(combined_df, str(tmp_path / "archive"))

    restored_df = archive.read_archive(spark, str(tmp_path / "archive")).select(
        "record"
    )
    assert_rows_equal(
        restored_df, [(record,) for record in [*records, b"not a record", b""]]
    )
    assert_rows_equal(
        rows(pq.read_table(tmp_path / "archive/payloads"), "payload"),
        [(binary,), (b"",)],
    )


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(Exception, match="ends inside a record"):
        rows(warc.read_files(spark, str(tmp_path)))


def test_sample_matches_reference_sql_and_shuffles_only_headers(
    large_spark, sample_dir
):
    result = jobs.archived_pages(large_spark, sample_dir)
    assert_native_plan(result)
    assert get_physical_plan(result).count(
        ") Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(result)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_rows_equal(
            result, conn.sql(jobs.get_expected_sql("archived_pages")).fetchall()
        )
    assert not large_spark.catalog.listTables(pattern="archive_*")


def test_hot_payload_does_not_skew_partitions(large_spark, tmp_path):
    html = (
        when(col("id") < 3_000, "hot").otherwise(col("id").cast("string")).alias("html")
    )
    pages = large_spark.range(3_300).select("id", lit("").alias("url"), html)
    archive.archive_pages(pages, str(tmp_path), id_column="id")
    restored_df = archive.read_archive(large_spark, str(tmp_path))
    partition_sizes = rows(
        restored_df.groupBy(spark_partition_id()).agg(count("payload"))
    )
    assert sum(size for _, size in partition_sizes) == 3_300
    assert max(size for _, size in partition_sizes) < 1_500


@pytest.mark.parametrize(
    "keep, message", [(1, "match its address"), (0, "lacks the payload")]
)
def test_read_detects_corrupted_or_missing_payload(spark, tmp_path, keep, message):
    archive.archive_pages(
        frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1]), str(tmp_path)
    )
    for file in Path(tmp_path, "payloads").glob("*.parquet"):
        # Deliberately corrupt (keep=1) or delete (keep=0) the stored payload.
        corrupted = pq.read_table(file).set_column(1, "payload", pa.array([b"changed"]))
        pq.write_table(corrupted.slice(0, keep), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match=message):
        rows(archive.read_archive(spark, str(tmp_path)))


def test_rejects_content_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        archive, "_address", lambda payload: payload.substr(1, 1).alias("address")
    )
    with pytest.raises(Exception, match="same address"):
        archive.archive_pages(
            frame(spark, PAGES_SCHEMA, [(1, "", "ab"), (2, "", "ac")]), str(tmp_path)
        )
    with pytest.raises(StorageError, match="no finished archive"):
        archive.read_archive(spark, str(tmp_path))


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive.archive_pages(frame(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert rows(archive.read_archive(spark, str(tmp_path))) == []
    with pytest.raises(StorageError, match="in use"):
        archive.archive_pages(
            frame(spark, PAGES_SCHEMA, EDGE_CASE_PAGES[:1]), str(tmp_path)
        )
