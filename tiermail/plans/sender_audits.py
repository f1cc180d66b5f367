"""Audits of unknown, lookalike and high-volume senders, domain risk and malicious campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    row_number,
    try_divide,
    when,
)

from tiermail.functions.addresses import (
    extract_domain,
    is_address,
    is_staff,
    normalize_or_null,
)
from tiermail.operators import accounts
from tiermail.operators.components import with_group_totals
from tiermail.operators.joins import lookup_join
from tiermail.operators.matching import find_alias_matches, find_one_edit_matches
from tiermail.operators.triage import deduplicate_messages
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.scratch import materialize

TOP_SENDERS = 10


def unknown_senders(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inbound senders not on any live list, with the reason their mail gets no banner."""
    inputs = Inputs(spark, in_dir, settings)
    is_active = accounts.is_active(settings)
    has_tier = coalesce(
        is_active & accounts.has_tier_code(inputs.tier_codes), lit(False)
    )
    account_flags = inputs.table("accounts").select(
        "account_id", is_active.alias("active"), has_tier.alias("tiered")
    )
    sender_status = (
        accounts.with_account(views.registered_addresses(inputs), account_flags)
        .groupBy(col("email").alias("sender"))
        .agg(bool_or("active").alias("active"), bool_or("tiered").alias("tiered"))
    )
    sender = col("sender")
    reason = (
        when(~is_address(sender), "not_address")
        .when(is_staff(sender, settings.staff_domain), "staff")
        .when(col("active").isNull(), "no_account")
        .when(~col("active"), "inactive")
        .when(~col("tiered"), "no_tier")
        .otherwise("not_synced")
    )
    unlisted_senders = _get_unlisted_senders(inputs).join(
        sender_status, "sender", "left"
    )
    return unlisted_senders.select(
        sender, "message_count", "last_seen", reason.alias("reason")
    )


def top_senders_per_tier(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top ten senders by volume per day and tier to detect relays with a member banner."""
    inputs = Inputs(spark, in_dir, settings)
    mail = views.inbound_mail(inputs, "mail_date", "sender").dropna(subset="sender")
    counts = mail.groupBy("mail_date", "sender").agg(count("*").alias("message_count"))
    # Spark applies the rank limit in each task before the shuffle, avoiding shuffling whole groups.
    rank_window = Window.partitionBy("mail_date", "tier").orderBy(
        desc("message_count"), "sender"
    )
    return (
        views.with_live_tier(counts, inputs)
        .withColumn("tier", inputs.tiers.name_or_none())
        .withColumn("sender_rank", row_number().over(rank_window))
        .filter(col("sender_rank") <= TOP_SENDERS)
        .select("mail_date", "tier", "sender_rank", "sender", "message_count")
    )


def sender_domain_risk(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate inbound mail by sender domain: volume, members, quarantines and malicious share."""
    inputs = Inputs(spark, in_dir, settings)
    is_scored = col("verdict").isNotNull().alias("scored")
    flags = ("malicious", "threat", "scored")
    per_sender = (
        views.inbound_mail(inputs, "sender", "malicious", "threat", is_scored)
        .groupBy("sender")
        .agg(count("*").alias("sent"), *[count_if(flag).alias(flag) for flag in flags])
    )
    quarantined_count = when(~inputs.tiers.rule_is_active(), col("threat")).otherwise(0)
    return (
        views.with_live_tier(per_sender, inputs)
        .groupBy(extract_domain(col("sender")).alias("domain"))
        .agg(
            F.sum("sent").alias("message_count"),
            count("*").alias("sender_count"),
            count("tier_rank").alias("listed_senders"),
            F.sum(quarantined_count).alias("quarantined"),
            try_divide(F.sum("malicious"), F.sum("scored")).alias("malicious_share"),
        )
        .filter(col("domain") != "")
    )


def missed_member_aliases(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find senders who get no banner only because of a plus tag or a multi-address list entry."""
    inputs = Inputs(spark, in_dir, settings)
    senders = materialize(
        _get_unlisted_senders(inputs).select("sender", "message_count"), "senders"
    )
    matches = find_alias_matches(senders, views.live_lists(inputs, "entry"))
    return matches.select(
        "sender", "entry", inputs.tiers.attribute("tier"), "message_count"
    )


def lookalike_senders(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unlisted senders at edit distance 1 from a listed address (typos or impersonation)."""
    inputs = Inputs(spark, in_dir, settings)
    senders = materialize(_get_unlisted_senders(inputs).drop("last_seen"), "senders")
    matches = find_one_edit_matches(
        senders, materialize(views.live_lists(inputs, "entry"), "entries")
    )
    tier = inputs.tiers.attribute("tier")
    return matches.select("sender", "entry", tier, "message_count", "malicious")


def malicious_campaigns(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster senders of malicious mail by shared malicious link hosts, and flag listed senders.

    A host is malicious if most of the messages that link to it are. This threshold prevents
    popular hosts from connecting unrelated campaigns.
    """
    inputs = Inputs(spark, in_dir, settings)
    mail = views.mail_log(inputs).filter("inbound").dropna(subset="sender")
    mail_links = mail.withColumn("link", explode_outer("link_hosts"))
    host = normalize_or_null(col("link")).alias("host")
    malicious_hosts = (
        deduplicate_messages(mail_links.dropna(subset="link"), host, "malicious")
        .groupBy("host")
        .agg((2 * count_if("malicious") > count("*")).alias("bad"))
        .filter("bad")
    )
    sender_host_pairs = materialize(
        mail_links.filter("malicious").select("sender", host).distinct(), "attacks"
    )
    campaigns = with_group_totals(
        sender_host_pairs.select("sender").distinct(),
        lookup_join(sender_host_pairs, malicious_hosts, "host", "inner"),
        "sender",
        "host",
        campaign=F.min("sender"),
        campaign_size=count("*"),
    )
    return views.with_live_tier(campaigns, inputs).select(
        "sender",
        "campaign",
        "campaign_size",
        col("tier_rank").isNotNull().alias("listed"),
    )


def _get_unlisted_senders(inputs: Inputs) -> DataFrame:
    mail = views.inbound_mail(inputs, "sender", "ts", "malicious").dropna(
        subset="sender"
    )
    per_sender = mail.groupBy("sender").agg(
        count("*").alias("message_count"),
        count_if("malicious").alias("malicious"),
        F.max("ts").alias("last_seen"),
    )
    # Avoid an anti-join: Spark may push it below the aggregation, causing skew when one task
    # receives all of a high-volume sender's mail.
    with_tier = views.with_live_tier(per_sender, inputs)
    return with_tier.filter(col("tier_rank").isNull()).drop("tier_rank")
