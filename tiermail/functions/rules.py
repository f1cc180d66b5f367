"""Column expressions for detection rules and the automations triggered by rule hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    lit,
    sort_array,
    when,
)

from tiermail.functions.constants import typed_array

# Verdicts from the external scoring model, compared by exact match.
MALICIOUS_VERDICT = "malicious"
SUSPICIOUS_VERDICT = "suspicious"

# Message classifications assigned by the automations, and the severity of a member banner.
BENIGN = "Benign"
MALICIOUS = "Malicious"
BANNER_SEVERITY = "informational"

# Delivery outcomes for inbound mail without a banner.
QUARANTINED = "quarantined"
UNTOUCHED = "untouched"


def hit_count(hits: Column) -> Column:
    """Return the number of rule hits in an array, or 0 if the array is null."""
    return coalesce(array_size(hits), lit(0))


def merge_rule_hits(own_hits: Sequence[Column], other_names: Column) -> Column:
    """Return the names of all rules that flagged a message.

    ``own_hits`` come first: each holds the rule name if the rule matches and null otherwise.
    ``other_names`` are appended unchanged, including duplicates and nulls.
    """
    return concat(array_compact(array(*own_hits)), coalesce(other_names, array()))


def distinct_names(hits: Column) -> Column:
    """Return the sorted, distinct, non-null names in an array of rule hits."""
    return sort_array(array_except(hits["name"], array(lit(None).cast("string"))))


def contains_any_name(names: Column, target_names: Sequence[str]) -> Column:
    """Return whether the array contains any of ``target_names``. Never null."""
    return coalesce(arrays_overlap(names, typed_array(target_names)), lit(False))


def is_threat(
    inbound: Column, num_hits: Column, malicious: Column, require_hit: bool
) -> Column:
    """Return whether remediation would quarantine the message if it came from a non-member."""
    return inbound & malicious & (num_hits > 0) if require_hit else inbound & malicious


def classify_message(member: Column, threat: Column) -> Column:
    """Return Benign for member mail regardless of verdict, Malicious for other threats, or null."""
    return when(member, BENIGN).when(threat, MALICIOUS)


def delivery_outcome(tier: Column, threat: Column) -> Column:
    """Return an inbound message's delivery outcome: its banner tier, quarantined or untouched."""
    return coalesce(tier, when(threat, QUARANTINED).otherwise(UNTOUCHED))
