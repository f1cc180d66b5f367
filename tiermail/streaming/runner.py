"""Shared helpers for running streaming jobs.

A duplicate message can arrive arbitrarily late, so Spark's built-in deduplication would have to
keep every ID in executor state indefinitely. The jobs deduplicate against a stored table instead.
A duplicate has the same timestamps as its original, so each batch is compared only with batches
whose time ranges overlap its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tiermail.operators.nights import get_time_span
from tiermail.operators.triage import with_message_facts
from tiermail.settings import Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.scratch import cached
from tiermail.sources.stored import StoredTable

BatchHandler = Callable[[DataFrame, str], None]


def read_mail_stream(inputs: Inputs) -> DataFrame:
    """Read the mail log as a stream and apply ``with_message_facts``, without deduplicating."""
    return with_message_facts(inputs.stream("messages"), inputs.settings)


def consume(
    stream_df: DataFrame,
    handler: BatchHandler,
    progress_dir: str,
    settings: Settings,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to ``handler`` with a label that is stable across replays.

    A batch is committed only after ``handler`` returns. Handlers use the label as an idempotency
    key, so retrying a partially failed batch performs only the missing writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, f"batch {batch_id}")

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    if settings.poll_interval:
        writer = writer.trigger(processingTime=settings.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=f"{progress_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_deduplicated(
    messages_df: DataFrame, handler: BatchHandler, progress_dir: str, settings: Settings
) -> None:
    """Run ``consume`` with messages deduplicated across batches. Requires ``logged_at``."""
    seen_table = StoredTable(messages_df.sparkSession, f"{progress_dir}/seen")

    def deduplicate_batch(batch_df: DataFrame, label: str) -> None:
        if logged_span := get_time_span(batch_df, "logged_at"):
            seen_table.append_new(
                batch_df.drop("logged_at").distinct(), "message_id", label, logged_span
            )
            handler(seen_table.read_last_write(), label)

    consume(messages_df, deduplicate_batch, progress_dir, settings)
