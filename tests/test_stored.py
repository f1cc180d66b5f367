"""Tests that writes to stored outputs are atomic and idempotent."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import NOON, Stop, assert_rows_equal, frame
from tiermail.errors import StorageError
from tiermail.functions.clock import TimeRange
from tiermail.operators.nights import InputSummary
from tiermail.sources import stored
from tiermail.sources.outputs import Outputs

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 3, day) for day in (3, 4, 5))


def make_dated_input(digests):
    """Build per-date input summaries that share a row count and differ only by digest."""
    return {day: InputSummary(10, str(digest)) for day, digest in digests.items()}


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path))


def test_partial_write_is_not_visible_to_readers(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(2))
    failing_col = when(col("id") < 90, col("id")).otherwise(raise_error("disk full"))

    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).select(failing_col.alias("id")))

    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(table.replace(spark.range(5, 6)), [(5,)])
    assert len(table.superseded()) == 2


def test_reader_keeps_snapshot_after_replace(spark, outputs):
    table = outputs.table("numbers")
    snapshot = table.replace(spark.range(2))
    table.replace(spark.range(0))
    assert_rows_equal(snapshot, [(0,), (1,)])
    assert_rows_equal(table.read(), [])


def test_appends_are_idempotent_compacted_and_pruned_by_time(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    table = outputs.table("numbers")
    hours = [
        TimeRange(NOON + timedelta(hours=hour), NOON + timedelta(hours=hour))
        for hour in range(8)
    ]
    for batch_id, time_range in enumerate(hours):
        for _ in range(2):
            table.append(
                spark.range(batch_id, batch_id + 1, numPartitions=1),
                f"batch {batch_id}",
                time_range,
            )

    assert_rows_equal(table.read(), zip(range(8)))
    assert [part.merges for part in table.current().parts] == [0, 2, 1, 0]
    assert_rows_equal(table.read_last_write(), [(7,)])
    assert_rows_equal(table.read_near(hours[5]), [(5,), (6,)])


def test_resolves_latest_version_for_any_version_count(outputs):
    files = outputs.files("notes")
    with pytest.raises(StorageError, match="Nothing has been published"):
        files.location()
    for version in range(1, 20):
        assert files.publish(lambda path: None) == files.location()
        assert files.current().number == version


def test_concurrent_write_conflict_fails_slower_writer(outputs):
    def publish_competing_version(path):
        outputs.files("notes").publish(lambda path: None)

    with pytest.raises(StorageError, match="another writer"):
        outputs.files("notes").publish(publish_competing_version)


@pytest.mark.parametrize("size, is_rewritten", [(4, True), (20_000, False)])
def test_keyed_table_upserts_match_dict_model(
    spark, outputs, monkeypatch, size, is_rewritten
):
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 3)
    table = outputs.keyed_table("counts", "key")
    schema = "key INT, value INT"
    expected = {}
    table.create(schema)
    assert_rows_equal(table.read(), [])
    updates = [(range(size), [])] + [
        ([1, 2, 3], []),
        ([2], [1]),
        ([1], [3]),
        ([4], [2]),
    ] * 2
    for step, (upserted_keys, deleted_keys) in enumerate(updates):
        upserted_rows = [(key, step) for key in upserted_keys]
        deleted_rows = [(key, expected.pop(key)) for key in deleted_keys]
        expected.update(upserted_rows)
        table.upsert(
            frame(spark, schema, upserted_rows),
            deleted=frame(spark, schema, deleted_rows),
        )
        assert_rows_equal(table.read(), expected.items())
    first_part = outputs.table("counts").current().parts[0]
    assert first_part.folder.startswith("v0000000002") != is_rewritten


def test_dated_table_rebuilds_only_stale_dates_and_allows_empty_results(spark, outputs):
    table = outputs.dated_table("daily", "day")
    requested_dates = []

    def make_builder(value):
        def build_rows(dates):
            requested_dates.append(dates)
            return frame(
                spark, "day DATE, value INT", [(day, value) for day in dates if value]
            )

        return build_rows

    table.refresh(make_dated_input({MONDAY: 5, TUESDAY: 5}), make_builder(1))
    table.refresh(make_dated_input({MONDAY: 5, TUESDAY: 5}), make_builder(2))
    table.refresh(make_dated_input({TUESDAY: 6, WEDNESDAY: 1}), make_builder(3))
    table.refresh(
        make_dated_input({TUESDAY: 6, WEDNESDAY: 1}),
        make_builder(None),
        redo=[WEDNESDAY],
    )

    assert requested_dates == [[MONDAY, TUESDAY], [TUESDAY, WEDNESDAY], [WEDNESDAY]]
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 3)])
    assert_rows_equal(table.read_dates([TUESDAY, WEDNESDAY]), [(TUESDAY, 3)])


def test_interrupted_rebuild_resumes_from_last_commit(spark, outputs, monkeypatch):
    monkeypatch.setattr(stored, "DATES_PER_COMMIT", 1)
    table = outputs.dated_table("daily", "day")
    requested_dates = []

    def build_rows(dates):
        requested_dates.extend(dates)
        if len(requested_dates) == 2:
            raise Stop
        return frame(spark, "day DATE", zip(dates))

    with pytest.raises(Stop):
        table.refresh(make_dated_input({MONDAY: 1, TUESDAY: 1}), build_rows)

    table.refresh(make_dated_input({MONDAY: 1, TUESDAY: 1}), build_rows)
    assert_rows_equal(table.read(), [(MONDAY,), (TUESDAY,)])
    assert requested_dates == [MONDAY, TUESDAY, TUESDAY]
