"""Live list lookups for streaming jobs, materialised once per version and filtered per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tiermail.operators import lists
from tiermail.operators.joins import fits_broadcast, build_key_filter
from tiermail.plans import views
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs


class SenderListLookup:
    """Looks up senders in the live lists without shuffling the lists for every batch.

    Lists too large to broadcast are normalised into the snapshot table ``<job>_lists``, sorted by
    email hash. The snapshot is rebuilt only when the source files or the tiers change.
    """

    def __init__(self, inputs: Inputs, outputs: Outputs, job: str) -> None:
        self._inputs = inputs
        self._snapshot = outputs.table(f"{job}_lists")

    def listed(self, batch_df: DataFrame) -> DataFrame:
        """Return the current ``(email, tier_rank)`` entries for at least the batch's senders."""
        inputs = self._inputs
        if fits_broadcast(live_lists_df := views.live_lists(inputs)):
            return live_lists_df
        version = f"{inputs.version('list_entries')} {inputs.tiers.digest()}"
        # List the source files again so the snapshot is never older than its version label.
        sorted_df = lists.with_email_hash(views.live_lists(inputs)).orderBy(
            lists.HASH_COLUMN
        )
        return filter_by_batch_senders(
            self._snapshot.replace(sorted_df, version), batch_df
        )

    def members(self, batch_df: DataFrame) -> DataFrame:
        """Return the entries from ``listed``, excluding tiers whose rule is disabled."""
        return self._inputs.tiers.with_active_rule(self.listed(batch_df))


def filter_by_batch_senders(
    hashed_lists_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Filter stored lists to the rows whose email hash matches a sender in the batch."""
    sender_filter = build_key_filter(
        batch_df.select(xxhash64("sender").alias(lists.HASH_COLUMN))
    )
    return sender_filter(hashed_lists_df).drop(lists.HASH_COLUMN)
