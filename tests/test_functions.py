"""Tests comparing column expressions to Python's string, CSV and JSON handling on synthetic text."""

import csv
import io
import json
from datetime import date, datetime, time

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct, transform

from tests.support import frame, rows
from tiermail.functions import addresses, attachments, clock, csv_text, json_text

# Each Hypothesis example triggers a Spark job, so use a whole table of values per example.
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def evaluate_column_function(spark, function, values, data_type="STRING"):
    df = frame(spark, f"position INT, value {data_type}", enumerate(values))
    results = dict(rows(df.select("position", function(col("value")))))
    return [results[position] for position in range(len(values))]


def read_csv(spark, texts):
    def summarize_record(record):
        first_field = csv_text.first_field(record)
        field_count = csv_text.field_count(record)
        return array(first_field, field_count.cast("string"))

    return evaluate_column_function(
        spark,
        lambda text: transform(csv_text.split_records(text), summarize_record),
        texts,
    )


@few_large_examples
@given(
    st.lists(st.text(addresses.WHITE_SPACE + "aZ@!~\x7f\x00İΣßÉ\u200b📚"), min_size=80)
)
def test_normalize_matches_python_strip_and_lower(spark, texts):
    expected = [text.strip().lower() for text in texts]
    assert evaluate_column_function(spark, addresses.normalize, texts) == expected


def test_normalize_for_export_trims_spaces_only(spark):
    raw_addresses = ["  Ann@Mail.Example ", "\tAnn@x\xa0", None]
    assert evaluate_column_function(
        spark, addresses.normalize_for_export, raw_addresses
    ) == [
        "ann@mail.example",
        "\tann@x\xa0",
        None,
    ]


def test_strips_tag_from_first_plus_in_local_part(spark):
    values = ["a+b+c@x", "a@x+y", "+b@x", "a+\n@x", "a+b@x@y", "a+b"]
    expected = ["a@x", "a@x+y", "@x", "a@x", None, None]
    assert evaluate_column_function(spark, addresses.strip_plus_tag, values) == expected


def test_decode_rejects_invalid_utf8_and_strips_one_bom(spark):
    bom = b"\xef\xbb\xbf"
    payloads = [
        bom + b"a\r\n",
        bom * 2,
        b"",
        b"\xffa",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        bom[:2],
    ]
    expected = ["a\r\n", "\ufeff", "", None, None, None, None]
    assert (
        evaluate_column_function(spark, attachments.decode, payloads, "BINARY")
        == expected
    )


@few_large_examples
@given(st.lists(st.text('a é,"\r\n\x85', max_size=25), min_size=80))
def test_csv_parsing_matches_python_csv_module(spark, texts):
    expected = [
        [
            [row[0], str(len(row))]
            for row in csv.reader(io.StringIO(text, newline=""))
            if row
        ]
        for text in texts
    ]
    assert read_csv(spark, texts) == expected


def test_long_csv_fields_and_records_are_not_truncated(spark):
    field = 'a"\n' * 100_000
    text = '"' + field.replace('"', '""') + '"' + "," * 100_000
    assert read_csv(spark, [text]) == [[[field, "100001"]]]


def test_is_json_object_requires_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": "]"}]}\n', '{"a": 1, "a": 2}', '{"_seal": 1}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{},{"_seal": 1}]',
        '{"a": "\t"}',
        '{"a": {"b": tru}}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    actual = evaluate_column_function(spark, json_text.is_json_object, valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_parse_iso_timestamp_rejects_invalid_values_and_other_formats(spark):
    invalid = [
        "2025-02-29T08:00:00",
        "2025-03-17T24:00:00",
        "2025-03-17T23:59:60",
        "2025-03-17T08:00",
    ]
    invalid += [
        "0000-01-01T00:00:00",
        "2025-03-17T08:00:00\n",
        "2025-03-17T08:00:00.5",
        "now",
    ]
    actual = evaluate_column_function(
        spark, json_text.parse_iso_timestamp, ["2024-02-29T08:00:00", *invalid]
    )
    assert actual == [datetime(2024, 2, 29, 8)] + [None] * len(invalid)


@few_large_examples
@given(st.lists(st.text(), min_size=40))
def test_to_json_string_round_trips(spark, texts):
    assert (
        list(
            map(
                json.loads,
                evaluate_column_function(spark, json_text.to_json_string, texts),
            )
        )
        == texts
    )


def test_clock_ignores_session_time_zone(large_spark):
    def apply_clock_functions(ts):
        return struct(
            clock.truncate_to_hour(ts).alias("hour"),
            clock.last_date_at(ts, time(2, 30)).alias("on_the_dot"),
            clock.last_date_at(ts, time(2, 31)).alias("just_before"),
        )

    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    assert evaluate_column_function(
        large_spark, apply_clock_functions, [dst_gap_timestamp], "TIMESTAMP_NTZ"
    ) == [
        {
            "hour": datetime(2025, 3, 9, 2),
            "on_the_dot": date(2025, 3, 9),
            "just_before": date(2025, 3, 8),
        }
    ]
