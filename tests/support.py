"""Helpers for building input tables and comparing results. All addresses and mail are synthetic."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from email.message import EmailMessage
from io import StringIO
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest.mock import Mock, patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiermail import catalog
from tiermail.sources import schemas
from tiermail.sources.outputs import Outputs
from tiermail.sources.versions import Version, VersionedOutput

NOON = datetime(2025, 3, 10, 12)
REPORT_SERVER = "reports@ledgerhost.example"


def tier(name: str, priority: int, override: str | None = None) -> tuple:
    title = name.title()
    display_texts = (f"Member: {title}", f"{title} member", f"Holds a {name} card.")
    return (
        name,
        priority,
        f"members_{name}",
        f"{title} Export",
        override,
        *display_texts,
    )


class Site:
    """Input and output directories for a test.

    Each input table is a directory of Parquet files. All start empty except the lookup tables
    ``tiers``, ``tier_codes`` and ``list_catalog``.
    """

    def __init__(self, root: Path) -> None:
        self.input = str(root / "in")
        self.output = str(root / "out")
        self._seconds = count()
        for table in schemas.TABLE_SCHEMAS:
            self.set(table, [])
        self.set(
            "tiers",
            [tier("full", 1, " L-1 "), tier("digital", 2, " "), tier("limited", 3)],
        )
        self.set("tier_codes", [(1, "full"), (15, "digital"), (2, "limited")])
        self.set(
            "list_catalog",
            [(0, "L-2", "members_digital"), (1, "L-3", "members_limited")],
        )

    def set(
        self,
        table: str,
        rows: Iterable[tuple],
        file_index: int = 0,
        age: timedelta = timedelta(),
    ) -> None:
        """Write one Parquet file of a table, overwriting any file with the same index."""
        path = Path(self.input, f"{table}.parquet", f"{file_index:03d}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow_table(schemas.TABLE_SCHEMAS[table], rows), path)
        # Streaming file sources process files in modification time order.
        os.utime(path, ((NOON - age).timestamp() + next(self._seconds),) * 2)

    def land(
        self, table: str, rows: Iterable[tuple], age: timedelta = timedelta()
    ) -> None:
        """Append a file to a table, backdating its modification time by ``age``."""
        self.set(
            table, rows, len(list(Path(self.input, f"{table}.parquet").iterdir())), age
        )

    def stored(self, spark: SparkSession, name: str) -> DataFrame:
        return Outputs(spark, self.output).table(name).read()


def make_message(
    message_id: int,
    sender: str | None,
    verdict: str | None = "clean",
    rules: Iterable[str] | None = (),
    *,
    inbound: bool | None = True,
    ts: datetime = NOON,
    logged_at: datetime | None = None,
    recipient: str | None = "desk@staff.example",
    subject: str | None = "Question",
    hosts: list[str] | None = None,
    files: list[str] | None = None,
) -> tuple:
    """Build a ``messages`` row."""
    rule_hits = None if rules is None else [{"name": name} for name in rules]
    header_fields = (
        message_id,
        ts,
        logged_at or ts,
        inbound,
        sender,
        recipient,
        subject,
    )
    return (*header_fields, hosts, files, verdict, rule_hits)


def make_feed_record(feed_seq: int, message_id: int, verdict: str | None) -> tuple:
    """Build a ``message_feed`` row for a flagged inbound message from a non-member."""
    payload = {
        "id": message_id,
        "received": NOON.isoformat(),
        "type": {"inbound": True},
        "ml": {"attack_score": {"verdict": verdict}},
        "triage": {"flagged_rules": [{"name": "Link"}]},
    }
    return (feed_seq, NOON, json.dumps(payload))


def make_roster_csv(*addresses: str) -> bytes:
    return "\r\n".join(["EmailAddress", *addresses]).encode()


def make_inbox_mail(
    mail_seq: int,
    subject: str,
    csv: bytes | None,
    branch: int = 1,
    sender: str = REPORT_SERVER,
) -> tuple:
    """Build an ``inbox_mail`` row with a text part and an optional CSV attachment."""
    mail = EmailMessage()
    mail["From"], mail["Subject"] = sender, subject
    mail.set_content("The roster is attached.")
    if csv is not None:
        mail.add_attachment(csv, "text", "csv", filename="roster.csv")
    return (mail_seq, branch, NOON, sender, subject, mail.as_bytes())


def make_report_mail(
    mail_seq: int,
    subject: str,
    csv: bytes | None,
    branch: int = 1,
    received_at: datetime = NOON,
) -> tuple:
    """Build a ``report_mail`` row with a text part and an optional CSV attachment."""
    parts = [
        ("multipart/mixed", None, None),
        ("text/plain", None, b"The roster is attached."),
    ]
    if csv is not None:
        parts.append(("text/csv", "roster.csv", csv))
    return (mail_seq, branch, received_at, REPORT_SERVER, subject, parts)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def on_commit(
    table: str, action: Callable[[], None], committed: bool = True
) -> Iterator[None]:
    """Run ``action`` after each data commit to ``table``, or before if ``committed`` is False."""
    original_commit = VersionedOutput._commit

    def patched_commit(output: VersionedOutput, version: Version) -> Version:
        is_target_commit = output.path.endswith(f"/{table}") and version.parts
        if is_target_commit and not committed:
            action()
        original_commit(output, version)
        if is_target_commit and committed:
            action()
        return version

    with patch.object(VersionedOutput, "_commit", patched_commit):
        yield


def fail_on_commit(table: str, committed: bool = False) -> AbstractContextManager:
    """Simulate a crash when a job commits to the given output table."""
    return on_commit(table, Mock(side_effect=Stop), committed)


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session in a DST time zone, with auto-broadcast and partition coalescing off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@dataclass
class SparkMetrics:
    """Spark metrics summed over all tasks, plus the metadata of each file scan."""

    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    scans: list[dict] = field(default_factory=list)

    def add(self, event: dict) -> None:
        if metrics := event.get("Task Metrics"):
            self.read_rows += metrics["Input Metrics"]["Records Read"]
            self.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            self.written_rows += metrics["Output Metrics"]["Records Written"]
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
        self.scans += [
            node["metadata"] for node in nodes if "PushedFilters" in node["metadata"]
        ]


@contextmanager
def capture_metrics(spark: SparkSession) -> Iterator[SparkMetrics]:
    """Record a Spark event log for the block and aggregate it into the yielded metrics on exit."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = SparkMetrics()
    with TemporaryDirectory() as log_dir:
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        no_attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", no_attempt_id, log_uri, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            metrics.add(json.loads(line))


def query_duckdb(in_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a directory of input tables."""
    with duckdb.connect() as connection:
        for table in schemas.TABLE_SCHEMAS:
            path = Path(in_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(sql))


def view(in_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows."""
    return rows(query_duckdb(in_dir, catalog.with_shared_views(sql)))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, optionally selecting ``columns``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    selected = table.select(columns) if columns else table
    return list(zip(*(column.to_pylist() for column in selected.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two results contain the same rows, ignoring order but counting duplicates."""
    actual_counts = _to_row_multiset(
        rows(actual) if isinstance(actual, DataFrame | pa.Table) else actual
    )
    expected_counts = _to_row_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def assert_matches_sql(result_df: DataFrame, site: Site, job: str) -> None:
    """Assert that a result matches the job's reference SQL on the site's current input tables."""
    assert_rows_equal(
        result_df, rows(query_duckdb(site.input, catalog.get_expected_sql(job)))
    )


def get_physical_plan(table: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as buffer:
        table.explain("formatted")
    return buffer.getvalue()


def _to_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _to_row_multiset(result: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in result
    )
