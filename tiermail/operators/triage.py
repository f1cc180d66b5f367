"""Match messages against the tier lists and classify them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bool_or,
    col,
    expr,
    get,
    when,
)

from tiermail.functions import rules
from tiermail.functions.addresses import normalize_or_null
from tiermail.operators.joins import lookup_join
from tiermail.settings import Settings
from tiermail.tiers import Tiers


def apply_rules(messages: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Prepend a hit to ``other_rules`` for each named predicate that a message matches."""
    if not predicates:
        return messages
    matched = [when(predicate, name) for name, predicate in predicates.items()]
    names = rules.merge_rule_hits(matched, col("other_rules.name"))
    return messages.withColumn("other_rules", arrays_zip(names.alias("name")))


def with_message_facts(messages: DataFrame, settings: Settings) -> DataFrame:
    """Add the derived columns that the rules need, except for the sender's tier.

    ``sender`` is normalized and null if blank, ``mail_date`` is the arrival date, ``other_hits``
    counts the hits of other rules, ``malicious`` flags a malicious verdict, and ``threat`` flags
    messages to quarantine unless the sender is a member.
    """
    site_rules = {name: expr(condition) for name, condition in settings.rules.items()}
    hits = rules.hit_count(col("other_rules"))
    malicious = col("verdict").eqNullSafe(rules.MALICIOUS_VERDICT)
    inbound = col("inbound").eqNullSafe(True)
    return apply_rules(messages, site_rules).withColumns(
        {
            "sender": normalize_or_null(col("sender_email")),
            "mail_date": col("ts").cast("date"),
            "other_hits": hits,
            "malicious": malicious,
            "threat": rules.is_threat(
                inbound, hits, malicious, settings.require_rule_hit
            ),
        }
    )


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``message_id``, projecting to the given columns before the shuffle.

    Log rows with the same ID are duplicates, so all columns derived from them are equal.
    """
    return messages.select("message_id", *columns).distinct()


def with_sender_entry(
    messages: DataFrame, addresses: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join messages to ``addresses`` on ``sender`` = ``email`` and any additional ``keys``."""
    lookup = addresses.withColumnRenamed("email", "sender")
    return lookup_join(messages, lookup, ["sender", *keys], how)


def with_tier(messages: DataFrame, lists: DataFrame, *keys: str) -> DataFrame:
    """Look up the sender's ``tier_rank`` in disjoint lists. Only inbound mail has a tier."""
    inbound_sender = when(col("inbound"), col("sender"))
    return with_sender_entry(
        messages.withColumn("sender", inbound_sender), lists, *keys
    )


def evaluate_tier_rules(
    messages: DataFrame,
    entries: DataFrame,
    tier_names: Sequence[str],
    inactive_tiers: Sequence[str] = (),
) -> DataFrame:
    """Match each message against ``(email, tier)`` entries, returning two flags per named tier.

    ``in_<tier>`` is true if the sender is on that list. ``rule_<tier>`` also requires that the
    message is inbound, the sender is on no earlier list, and the tier isn't in ``inactive_tiers``.
    """
    tier_flags = [bool_or(col("tier") == name) for name in tier_names]
    memberships = entries.groupBy("email").agg(array(*tier_flags).alias("holders"))
    joined = with_sender_entry(
        messages.select("message_id", "inbound", "sender"), memberships
    )
    indexed_tiers = list(enumerate(tier_names))
    first_match = array_position("holders", True) - 1
    is_inactive = first_match.isin(
        [index for index, name in indexed_tiers if name in inactive_tiers]
    )
    fired_index = when(col("inbound") & ~is_inactive, first_match)
    return deduplicate_messages(
        joined,
        *[
            get("holders", index).eqNullSafe(True).alias(f"in_{name}")
            for index, name in indexed_tiers
        ],
        *[
            fired_index.eqNullSafe(index).alias(f"rule_{name}")
            for index, name in indexed_tiers
        ],
    )


def with_outcome(messages: DataFrame, tiers: Tiers) -> DataFrame:
    """Add tier, banner and classification to rows that have ``tier_rank`` and ``threat``."""
    is_member = col("tier_rank").isNotNull()
    return messages.select(
        "*",
        *map(tiers.attribute, ("tier", "banner_title", "banner_body")),
        when(is_member, rules.BANNER_SEVERITY).alias("severity"),
        rules.classify_message(is_member, col("threat")).alias("classification"),
    )


def triage(
    messages: DataFrame, lists: DataFrame, tiers: Tiers, *keys: str
) -> DataFrame:
    """Return one outcome per message, with ``rule_hits`` counting both tier and other rule hits.

    ``list_rank`` is the sender's tier. ``tier_rank`` is the same, or null if its rule is inactive.
    Deduplication runs after the lookup, when each row has been reduced to a few small columns.
    """
    projected = messages.select(
        "message_id", "inbound", "sender", "other_hits", "threat", *keys
    )
    deduped = deduplicate_messages(
        with_tier(projected, lists, *keys), "tier_rank", "other_hits", "threat", *keys
    )
    rank = col("tier_rank")
    evaluated = deduped.withColumns(
        {"list_rank": rank, "tier_rank": when(tiers.rule_is_active(), rank)}
    )
    rule_hits = col("other_hits") + rank.isNotNull().cast("int")
    return with_outcome(evaluated, tiers).withColumn("rule_hits", rule_hits)
