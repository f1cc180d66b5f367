"""Triage jobs that compute banners, rule hits and quarantine decisions for the mail log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    stack,
    when,
)

from tiermail.functions import rules
from tiermail.functions.columns import aggregate_checksum
from tiermail.operators import feed, lists
from tiermail.operators.nights import summarize_input_by_date, filter_by_dates
from tiermail.operators.triage import (
    evaluate_tier_rules,
    deduplicate_messages,
    triage,
    with_sender_entry,
    with_tier,
)
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs
from tiermail.sources.scratch import cached

# A site's default tiers, in rule precedence order.
STANDARD_TIERS = ("full", "digital", "limited")
# Digital cards are the easiest to obtain, so theirs is the rule a site would try disabling.
DIGITAL_OFF = Settings(inactive_rules=("digital",))
QUEUE_COLUMNS = ["message_id", "ts", "sender", "recipient_email", "rule_names"]


def message_triage(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each message's banner and classification from the live lists and overwrite ``triage``.

    Inbound mail from a listed sender is Benign regardless of its verdict. Other inbound mail is
    Malicious if it has a malicious verdict and at least one detection rule flagged it.
    """
    inputs = Inputs(spark, in_dir, settings)
    label = settings.run_label("message_triage")
    return store_triage(
        views.live_lists(inputs), inputs, Outputs(spark, out_dir), label
    )


def inactive_rule_triage(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DIGITAL_OFF,
) -> DataFrame:
    """Run triage with some tier rules disabled, returning each sender's tier with the outcome.

    Members of the tiers in ``Settings.inactive_rules`` lose their banner and can be quarantined,
    with no fallback to a lower tier's rule. Overwrites ``inactive_rule_triage``, so the setting
    can be tested before it is applied to ``message_triage``.
    """
    inputs = Inputs(spark, in_dir, settings)
    outcomes = triage(views.mail_log(inputs), views.live_lists(inputs), inputs.tiers)
    list_tier = inputs.tiers.attribute("tier", "list_rank").alias("list_tier")
    result = outcomes.select("message_id", list_tier, "banner_title", "classification")
    return Outputs(spark, out_dir).table("inactive_rule_triage").replace(result)


def tier_rule_matches(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each message, return which lists contain its sender and which tier rule fires.

    Rules apply only to inbound mail and are evaluated in precedence order, so at most one fires
    even when the lists overlap.
    """
    inputs = Inputs(spark, in_dir, settings)
    entries = inputs.tiers.named(views.live_entries(inputs))
    return evaluate_tier_rules(
        views.mail_log(inputs), entries, STANDARD_TIERS, settings.inactive_rules
    )


def flagged_rules(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each message's rule hits, tier rule first, and whether any is a member rule."""
    flagged = get_flagged_messages(Inputs(spark, in_dir, settings))
    hits = flagged.select("*", posexplode("hits").alias("position", "rule_name"))
    return hits.select(
        "message_id", (col("position") + 1).alias("hit_pos"), "rule_name", "member_hit"
    )


def quarantine_queue(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Queue flagged, malicious mail from non-members for quarantine, with the rules that fired.

    Appends only messages not already in ``quarantine_queue`` and returns the whole queue.
    """
    inputs = Inputs(spark, in_dir, settings)
    threats = _with_rule_names(views.mail_log(inputs).filter("threat")).select(
        QUEUE_COLUMNS
    )
    ranked = with_sender_entry(threats, views.live_members(inputs))
    queued = ranked.filter(col("tier_rank").isNull()).select(QUEUE_COLUMNS).distinct()
    return (
        Outputs(spark, out_dir)
        .table("quarantine_queue")
        .append_new(queued, "message_id")
    )


def quarantine_reconcile(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Release or quarantine mail whose status changes under the latest nightly lists and verdicts.

    Overwrites ``quarantine_changes`` with the actions and returns them. Also rewrites
    ``quarantine_queue`` to contain exactly the logged mail that is now held, so the job is
    idempotent. Queued messages that are no longer in the log are retained.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    queue = outputs.table("quarantine_queue")
    with cached(_get_hold_candidates(inputs)) as mail, cached(
        _with_hold_flags(mail, inputs)
    ) as evaluated:
        action = when(col("is_held"), "quarantine").otherwise("release").alias("action")
        changed = evaluated.filter("was_held != is_held")
        actions = changed.select("message_id", action, "verdict", "listed")
        changes = outputs.table("quarantine_changes").replace(actions)
        quarantined = evaluated.filter("is_held").select(QUEUE_COLUMNS)
        if queue.exists():
            quarantined = quarantined.unionByName(
                queue.read().join(evaluated, "message_id", "left_anti")
            )
        queue.replace(quarantined)
    return changes


def sender_account_links(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the account for each member's message, so a banner can link to the account record.

    If several accounts share the address, the lowest account ID in the highest tier is used.
    """
    inputs = Inputs(spark, in_dir, settings)
    account_tiers = lists.keep_best_tier(views.source_rosters(inputs), "account_id")
    account_lookup = account_tiers.groupBy("email").agg(
        F.min("tier_rank").alias("tier_rank"),
        inputs.tiers.in_best_tier(F.min, col("account_id")).alias("account_id"),
        count("*").alias("account_count"),
    )
    mail = views.mail_log(inputs).filter("inbound").select("message_id", "sender")
    joined = with_sender_entry(mail, account_lookup, how="inner")
    return inputs.tiers.named(
        deduplicate_messages(joined, "tier_rank", "account_id", "account_count")
    )


def triage_as_of(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay triage against the lists that were in effect when each message arrived.

    The effective list date is derived from the timestamp alone, so the as-of join is an equi-join.
    """
    inputs = Inputs(spark, in_dir, settings)
    calendar = views.export_calendar(inputs)
    list_date = calendar.date_of(calendar.in_force(col("ts"), settings.sync_time))
    mail = views.mail_log(inputs).withColumn("list_date", list_date)
    rosters = views.nightly_rosters(inputs).withColumnRenamed(
        "export_date", "list_date"
    )
    outcomes = triage(
        mail, lists.keep_best_tier(rosters, "list_date"), inputs.tiers, "list_date"
    )
    return outcomes.select("message_id", "list_date", "tier", "classification")


def triage_daily_summary(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update inbound message counts, sender counts and shares per day and outcome.

    Recomputes only the dates in ``triage_daily_summary`` whose mail has changed or that are listed
    in ``Settings.redo_dates``. A change to the lists, tiers or rules recomputes every input date.
    The input must contain complete data for each date it covers.
    """
    inputs = Inputs(spark, in_dir, settings)
    inbound = views.mail_log(inputs).filter("inbound")
    mail = inbound.select("message_id", "mail_date", "sender", "threat")
    (entries_checksum,) = (
        inputs.table("list_entries")
        .agg(aggregate_checksum("list_name", "entry"))
        .first()
    )
    input_summaries = summarize_input_by_date(
        mail, "mail_date", entries_checksum, inputs.tiers.digest()
    )

    def build_summary(dates: list[date]) -> DataFrame:
        return _summarize_by_day(filter_by_dates(mail, "mail_date", dates), inputs)

    table = Outputs(spark, out_dir).dated_table("triage_daily_summary", "mail_date")
    table.refresh(input_summaries, build_summary, settings.redo_dates)
    return table.read()


def store_triage(
    members: DataFrame, inputs: Inputs, outputs: Outputs, label: str | None
) -> DataFrame:
    """Triage the mail log against disjoint ``(email, tier_rank)`` lists; overwrite ``triage``."""
    outcomes = triage(views.mail_log(inputs), members, inputs.tiers).select(
        "message_id",
        "tier",
        "banner_title",
        "banner_body",
        "severity",
        "rule_hits",
        "classification",
    )
    return outputs.table("triage").replace(outcomes, label)


def get_flagged_messages(inputs: Inputs) -> DataFrame:
    """Return messages that hit a rule, with the rule names in ``hits`` and a ``member_hit`` flag."""
    tiers = inputs.tiers
    mail = views.mail_log(inputs).select(
        "message_id", "inbound", "sender", col("other_rules.name").alias("other_names")
    )
    ranked = with_tier(mail, views.live_members(inputs))
    flagged = ranked.filter(
        col("tier_rank").isNotNull() | (array_size("other_names") > 0)
    )
    hits = rules.merge_rule_hits([tiers.attribute("rule_name")], col("other_names"))
    message_hits = deduplicate_messages(flagged, "tier_rank", "other_names").select(
        "message_id", hits.alias("hits")
    )
    return message_hits.withColumn(
        "member_hit", rules.contains_any_name(col("hits"), tiers.values("rule_name"))
    )


def _with_rule_names(mail: DataFrame) -> DataFrame:
    names = rules.distinct_names(col("other_rules"))
    return mail.withColumn("rule_names", concat_ws("|", names))


def _get_hold_candidates(inputs: Inputs) -> DataFrame:
    """Return quarantine-eligible mail whose verdict was malicious or was revised in the feed."""
    inbound = views.mail_log(inputs).filter("inbound")
    flagged = (
        inbound.filter("other_hits > 0")
        if inputs.settings.require_rule_hit
        else inbound
    )
    mail = (
        _with_rule_names(flagged)
        .select(*QUEUE_COLUMNS, "verdict", "malicious")
        .distinct()
    )
    records = feed.get_valid_records(feed.parse_feed(inputs.table("message_feed")))
    revisions = feed.get_latest_per_message(records, "verdict").withColumnRenamed(
        "verdict", "revised"
    )
    is_revised = col("feed_seq").isNotNull()
    return (
        mail.join(revisions, "message_id", "left")
        .filter(col("malicious") | is_revised)
        .withColumn(
            "verdict", when(is_revised, col("revised")).otherwise(col("verdict"))
        )
    )


def _with_hold_flags(mail: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``was_held`` based on the live lists and ``is_held`` based on the latest rosters."""
    membership_diff = lists.compare_keys(
        views.live_members(inputs),
        inputs.tiers.with_active_rule(
            lists.keep_best_tier(views.latest_rosters(inputs))
        ),
        ["email"],
    )
    was_listed = col("in_left").eqNullSafe(True)
    is_listed = col("in_right").eqNullSafe(True)
    return with_sender_entry(mail, membership_diff).withColumns(
        {
            "listed": is_listed,
            "was_held": col("malicious") & ~was_listed,
            "is_held": col("verdict").eqNullSafe(rules.MALICIOUS_VERDICT) & ~is_listed,
        }
    )


def _summarize_by_day(mail: DataFrame, inputs: Inputs) -> DataFrame:
    per_sender = (
        deduplicate_messages(mail, "mail_date", "sender", "threat")
        .groupBy("mail_date", "sender")
        .agg(count("*").alias("sent"), count_if("threat").alias("threats"))
    )
    tier = inputs.tiers.attribute("tier")
    sent_count = col("sent")
    quarantined_count = when(tier.isNull(), col("threats")).otherwise(0)
    # Unpivot each (date, sender) row into up to three outcomes to avoid a distinct sender count.
    outcome_counts = stack(
        lit(3),
        *(lit("all"), sent_count),
        *(lit(rules.QUARANTINED), quarantined_count),
        *(coalesce(tier, lit(rules.UNTOUCHED)), sent_count - quarantined_count),
    )
    summary = (
        views.with_member_tier(per_sender, inputs)
        .select("mail_date", "sender", outcome_counts.alias("outcome", "messages"))
        .filter(col("messages") > 0)
        .groupBy("mail_date", "outcome")
        .agg(
            F.sum("messages").alias("message_count"),
            count("sender").alias("sender_count"),
        )
    )
    daily_total = F.max("message_count").over(Window.partitionBy("mail_date"))
    return summary.withColumn("share", col("message_count") / daily_total)
