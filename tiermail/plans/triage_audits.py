"""Audits of member rule overrides, coverage gaps, and the impact of stale or missing lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, explode, when

from tiermail.functions import rules
from tiermail.operators import history, lists
from tiermail.operators.triage import deduplicate_messages, with_sender_entry
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs


def benign_overrides(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find possibly compromised members, whose malicious or suspicious mail was marked Benign."""
    inputs = Inputs(spark, in_dir, settings)
    is_suspicious = (
        col("verdict").eqNullSafe(rules.SUSPICIOUS_VERDICT).alias("suspicious")
    )
    override_at = when(col("malicious") | is_suspicious, col("ts")).alias("override_at")
    mail = views.inbound_mail(inputs, "sender", "malicious", is_suspicious, override_at)
    aggregations = {
        "message_count": count("*"),
        "malicious": count_if("malicious"),
        "suspicious": count_if("suspicious"),
        "first_override": F.min("override_at"),
        "last_override": F.max("override_at"),
    }
    return (
        mail.groupBy("sender")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .filter(col("first_override").isNotNull())
        .join(views.live_members(inputs, "sender"), "sender")
        .select("sender", inputs.tiers.attribute("tier"), *aggregations)
    )


def automation_conflicts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare daily remediation counts with and without the member exemption.

    A conflict is a member's malicious mail, which is marked Benign but would be quarantined without
    the exemption. ``untriggered`` is malicious mail that no rule flagged, so neither acts on it.
    """
    inputs = Inputs(spark, in_dir, settings)
    mail = views.mail_log(inputs).filter("inbound")
    malicious_mail = deduplicate_messages(
        mail.filter("malicious"), "mail_date", "sender", "threat"
    )
    per_sender = malicious_mail.groupBy("mail_date", "sender", "threat").count()
    is_member = col("tier_rank").isNotNull()
    is_threat = col("threat")
    per_day = (
        views.with_member_tier(per_sender, inputs)
        .groupBy("mail_date")
        .agg(
            F.sum("count").alias("scored_malicious"),
            _count_messages_where(is_member | is_threat).alias("core_quarantined"),
            _count_messages_where(is_member).alias("conflicts"),
            _count_messages_where(~is_member & is_threat).alias("custom_quarantined"),
            _count_messages_where(~is_member & ~is_threat).alias("untriggered"),
        )
    )
    return (
        mail.select("mail_date").distinct().join(per_day, "mail_date", "left").fillna(0)
    )


def quarantined_member_audit(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find quarantined mail from members who are in the account tables but not on any live list."""
    inputs = Inputs(spark, in_dir, settings)
    members = lists.keep_best_tier(views.source_rosters(inputs))
    unlisted = members.join(views.live_lists(inputs), "email", "left_anti")
    threats = (
        views.mail_log(inputs).filter("threat").select("message_id", "ts", "sender")
    )
    source_tier = inputs.tiers.attribute("tier").alias("source_tier")
    return deduplicate_messages(
        with_sender_entry(threats, unlisted, how="inner"), "ts", "sender", source_tier
    )


def rule_hit_stats(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each non-tier rule, count total hits, hits on members, and quarantines only it caused."""
    inputs = Inputs(spark, in_dir, settings)
    flagged = views.mail_log(inputs).filter(col("inbound") & (col("other_hits") > 0))
    names = rules.distinct_names(col("other_rules")).alias("names")
    ranked = with_sender_entry(
        flagged.select("message_id", "sender", "malicious", names),
        views.live_members(inputs),
    )
    is_member = col("tier_rank").isNotNull()
    is_quarantined = ~is_member & col("malicious")
    return (
        deduplicate_messages(ranked, "tier_rank", "malicious", "names")
        .withColumn("alone", array_size("names") == 1)
        .withColumn("rule_name", explode("names"))
        .groupBy("rule_name")
        .agg(
            count("*").alias("message_count"),
            count_if(is_member).alias("member_messages"),
            count_if(is_quarantined).alias("quarantined"),
            count_if(is_quarantined & col("alone")).alias("sole_trigger"),
        )
    )


def stale_banner_audit(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find messages whose banner the next sync would have changed, to measure list staleness."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    calendar = views.export_calendar(inputs)
    transitions = history.get_nightly_transitions(
        views.nightly_rosters(inputs), calendar
    )
    tier_changes = transitions.filter(~col("from_rank").eqNullSafe(col("to_rank")))
    effective_night = calendar.in_force(col("ts"), settings.sync_time).alias("night")
    mail = (
        views.mail_log(inputs)
        .filter("inbound")
        .select("message_id", "sender", effective_night)
    )
    stale = with_sender_entry(mail, tier_changes, "night", how="inner")
    return deduplicate_messages(stale, "night", "from_rank", "to_rank").select(
        "message_id",
        calendar.date_of(col("night")).alias("list_date"),
        calendar.date_of(col("night") + 1).alias("next_date"),
        tiers.attribute("tier", "from_rank").alias("shown_tier"),
        tiers.attribute("tier", "to_rank").alias("next_tier"),
    )


def missing_report_impact(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each tier, compute the impact an empty roster would have on its members' logged mail."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    members = lists.aggregate_tier_membership(
        views.latest_rosters(inputs), tiers
    ).select(
        col("email").alias("sender"),
        "tier_rank",
        (lists.tier_membership_count() > 1).alias("backed"),
    )
    has_fallback_tier = col("backed")
    impact = (
        views.inbound_mail(inputs, "sender", "threat")
        .groupBy("sender")
        .agg(count("*").alias("count"), count_if("threat").alias("threats"))
        .join(members, "sender")
        .groupBy("tier_rank")
        .agg(
            F.sum("count").alias("affected"),
            _count_messages_where(has_fallback_tier).alias("lowered"),
            _count_messages_where(~has_fallback_tier).alias("banner_lost"),
            F.sum(when(~has_fallback_tier, col("threats"))).alias("newly_malicious"),
        )
    )
    return tiers.named(tiers.frame(spark).join(impact, "tier_rank", "left").fillna(0))


def _count_messages_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
