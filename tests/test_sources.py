"""Tests for input readers and exchange format writers. All emails and addresses are synthetic."""

import csv
import json
from io import StringIO
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader

from tests.awkward_site import EDGE_CASE_ADDRESSES
from tests.support import assert_rows_equal, frame, rows
from tiermail import Settings
from tiermail.errors import InputError
from tiermail.operators.reports import explode_mime_parts
from tiermail.sources import inputs, list_documents, roster_csv
from tiermail.sources.inputs import Inputs
from tiermail.sources.mime import parse_mail
from tiermail.sources.scratch import new_scratch_path

VALUES = sorted(
    {
        *filter(None, EDGE_CASE_ADDRESSES),
        "\r",
        "\n",
        '"',
        "\\",
        "\0",
        '"]}',
        "\ufeffa",
        " ",
    }
)


def test_missing_table_or_column_raises_input_error(spark, site):
    with pytest.raises(InputError, match="no table at .*/accounts.parquet"):
        Inputs(spark, site.output).table("accounts")
    pq.write_table(
        pa.table({"account_id": [1]}), f"{site.input}/registrations.parquet/000.parquet"
    )
    with pytest.raises(InputError, match="registrations lacks: email"):
        Inputs(spark, site.input).table("registrations")


def test_reads_partition_column_from_directory_name(spark, tmp_path):
    source_table = pa.table(
        {"export_date": ["2025-03-03"], "tier": ["full"], "raw_email": ["a@x"]}
    )
    pq.write_to_dataset(source_table, tmp_path / "roster_rows.parquet", ["export_date"])
    df = Inputs(spark, str(tmp_path)).table("roster_rows")
    assert [(str(day), tier, email) for day, tier, email in rows(df)] == rows(
        source_table
    )


def test_settings_table_over_row_limit_raises_instead_of_truncating(
    spark, site, monkeypatch
):
    monkeypatch.setattr(inputs, "MAX_SETTINGS_ROWS", 2)
    with pytest.raises(InputError, match="tiers has over 2 rows"):
        list(Inputs(spark, site.input).tiers)


def test_setting_for_unknown_tier_raises_input_error(spark, site):
    with pytest.raises(InputError, match="unknown tiers: gold"):
        list(
            Inputs(spark, site.input, Settings(subjects={"gold": "Gold Export"})).tiers
        )


def test_jdbc_read_uses_source_name_mapping_and_range_partitioning(
    spark, site, monkeypatch
):
    calls = []

    def fake_jdbc(reader, url, table, **options):
        calls.append((url, table, options))
        if (
            table.startswith('(SELECT MIN("HOLDER NO")')
            and "FROM circ.Contacts" in table
        ):
            return frame(spark, "low INT, high INT", [(3, 90)])
        if table != "circ.Contacts":
            raise AnalysisException("no such table")
        return frame(
            spark, "EMAIL STRING, NOTE STRING, `HOLDER NO` INT", [("a@x", "", 3)]
        )

    def read(table, **extra):
        names = {
            "registrations": "circ.Contacts",
            "registrations.account_id": "Holder No",
            **extra,
        }
        settings = Settings(database_url="jdbc:fake", source_names=names)
        return Inputs(spark, site.input, settings).table(table)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    registrations_df = read("registrations")

    assert registrations_df.dtypes == [("account_id", "bigint"), ("email", "string")]
    assert rows(registrations_df) == [(3, "a@x")]
    url, table_name, options = calls[-1]
    assert (url, table_name, options["column"]) == (
        "jdbc:fake",
        "circ.Contacts",
        "HOLDER NO",
    )
    assert (options["lowerBound"], options["upperBound"]) == (3, 90)
    with pytest.raises(InputError, match="no readable table circ.Cards"):
        read("accounts", accounts="circ.Cards")
    with pytest.raises(InputError, match="circ.Contacts lacks: code_id, description"):
        read("account_codes", account_codes="circ.Contacts")


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    cluster_session = make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(cluster_session, "test").startswith(
        "hdfs:///shared/tiermail/test-"
    )
    assert (
        Path(new_scratch_path(make_session("local[2]", {}), "test")).parents[1].is_dir()
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session("yarn", {}), "test")


def test_csv_export_is_sorted_standard_csv_and_round_trips(large_spark, tmp_path):
    rosters_df = frame(
        large_spark, "tier STRING, email STRING", [("full", email) for email in VALUES]
    )
    export_dir = tmp_path / "export"

    roster_csv.write_rosters(rosters_df, ["full", "digital"], str(export_dir))

    def read_csv_files(tier):
        for file in sorted(export_dir.glob(f"tier={tier}/*.csv")):
            with file.open(newline="", encoding="utf-8") as stream:
                yield list(csv.reader(stream, strict=True))

    files = list(read_csv_files("full"))
    assert len(files) > 1 and all(records[0] == ["EmailAddress"] for records in files)
    assert [email for records in files for (email,) in records[1:]] == VALUES
    assert list(read_csv_files("digital")) == [[["EmailAddress"]]]
    assert_rows_equal(
        roster_csv.read_rosters(large_spark, str(export_dir)), rows(rosters_df)
    )


@settings(max_examples=10, deadline=None)
@given(
    st.sets(
        st.text(
            st.sampled_from('\0"\\\r\n ,#') | st.characters(codec="utf-8"), min_size=1
        )
    )
)
def test_csv_export_round_trips_arbitrary_text_with_crlf_endings(
    spark, tmp_path_factory, texts
):
    values = sorted(texts.union(map("".join, product('\0"\\\r\n a', repeat=3))))
    rosters_df = frame(
        spark, "tier STRING, email STRING", [("full", text) for text in values]
    )
    export_dir = tmp_path_factory.mktemp("csv") / "export"

    roster_csv.write_rosters(rosters_df, ["full"], str(export_dir))

    expected = StringIO()
    csv.writer(expected, quoting=csv.QUOTE_ALL).writerows(
        zip(["EmailAddress", *values])
    )
    assert [file.read_bytes() for file in export_dir.glob("*/*.csv")] == [
        expected.getvalue().encode()
    ]
    assert_rows_equal(roster_csv.read_rosters(spark, str(export_dir)), rows(rosters_df))


def test_writes_one_json_file_per_list_regardless_of_size(large_spark, site, tmp_path):
    large_spark.conf.set("spark.sql.shuffle.partitions", "13")
    large_spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    tiers = Inputs(large_spark, site.input).tiers
    output_dir = str(tmp_path / "documents")
    email_lists = [sorted(f"p{number}@x" for number in range(250_000)), [], VALUES]
    entries = [
        (email, rank) for rank, emails in enumerate(email_lists) for email in emails
    ]

    list_documents.write_documents(
        frame(large_spark, "email STRING, tier_rank INT", entries), tiers, output_dir
    )

    expected = []
    for tier, emails in zip(tiers.values("tier"), email_lists):
        body = Path(
            list_documents.document_path(large_spark, output_dir, tier)
        ).read_bytes()
        assert json.loads(body) == {"entries": emails}
        min_max = (min(emails, default=None), max(emails, default=None))
        expected.append((tier, len(emails), sum(map(len, emails)), *min_max, len(body)))
    assert_rows_equal(
        list_documents.describe_documents(large_spark, output_dir), expected
    )


@pytest.mark.parametrize(
    "body", ['{"entries":["a",\n"b",\n', '{"entries":["a"\n"b"]}\n']
)
def test_describe_documents_rejects_malformed_json(spark, tmp_path, body):
    # The documents are intentionally truncated or missing a comma.
    (tmp_path / "tier=full").mkdir()
    (tmp_path / "tier=full" / "part").write_text(body)
    with pytest.raises(Exception, match="incomplete|MALFORMED"):
        rows(list_documents.describe_documents(spark, str(tmp_path)))


def test_mime_parts_are_parsed_depth_first_with_exact_payloads(spark):
    content = "\r\n".join(
        [
            'Content-Type: Multipart/Mixed; boundary="cut"',
            "",
            "--cut",
            "",
            "plain\nline",
            "--cut",
            "Content-Type: message/rfc822",
            "",
            'Content-Type: text/csv; name="rôle',
            ' list.csv"',
            "Content-Transfer-Encoding: Quoted-Printable ",
            "",
            "caf=E9=",
            "@x",
            "--cut",
            "Content-Type: application/pdf; name=ignored",
            "Content-Disposition: attachment; filename*0*=utf-8''r%C3%B4; filename*1=le.pdf",
            "Content-Transfer-Encoding: base64",
            "",
            "AAH/",
            "--cut--",
        ]
    )
    mail_df = frame(spark, "mail_seq BIGINT, content BINARY", [(1, content.encode())])
    assert rows(explode_mime_parts(parse_mail(mail_df)).drop("mail_seq")) == [
        (0, "multipart/mixed", None, None),
        (1, "text/plain", None, b"plain\nline"),
        (2, "message/rfc822", None, None),
        (3, "text/csv", "rôle list.csv", b"caf\xe9@x"),
        (4, "application/pdf", "rôle.pdf", b"\x00\x01\xff"),
    ]


def test_parse_mail_tolerates_malformed_messages(spark):
    # Synthetic messages, intentionally malformed.
    messages = [
        b"",
        bytes(range(256)),
        b"Content-Type: multipart/mixed\r\n\r\nno boundary",
        b"Content-Type: t\xffxt/csv\r\nContent-Transfer-Encoding: base64\r\n\r\n%%%A",
        b"Content-Disposition: attachment; filename*=no-such-charset''a%ff.csv\r\n\r\n",
        b"Content-Disposition: attachment; filename*=utf-7''+2AA-.csv\r\n\r\n",
        b"Content-Disposition: attachment; filename*=a; filename*0=b\r\n\r\n",
        b"Content-Type: message/rfc822\r\n\r\n" * 3000,
    ]
    mail_df = frame(spark, "mail_seq BIGINT, content BINARY", enumerate(messages))
    assert len(rows(parse_mail(mail_df))) == len(messages)
