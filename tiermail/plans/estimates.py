"""Sketch-based estimates for when exact results would be expensive or require raw addresses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
)

from tiermail.functions.addresses import extract_domain, is_address, normalize_or_null
from tiermail.functions.clock import seconds_between
from tiermail.operators import bloom
from tiermail.operators.nights import filter_by_dates
from tiermail.operators.triage import with_sender_entry
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs
from tiermail.sources.stored import find_late_arrival_dates

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, and a standard error under 1%.
HLL_LOG_REGISTERS = 14

# Minimum share of messages for a heavy hitter. With this many items tracked, the count error is
# under 0.025% of all messages, so every item at 0.2% or more is reported and none under 0.1%.
HEAVY_HITTER_MIN_SHARE = 0.0015
HEAVY_HITTERS_TRACKED = 10_000
HEAVY_HITTERS_READ = 1_000
# Pre-merge the per-partition sketches in this many groups to avoid a single-task bottleneck.
HEAVY_HITTER_MERGE_GROUPS = 256

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
SLOW_SECONDS = 300


def approx_roster_sizes(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate nightly and rolling 7-day distinct address counts, per tier and overall (``all``).

    Stores one sketch per night and tier in ``roster_sketches``. Sketches contain no addresses, so
    they can be retained longer than the rosters. Only new or changed nights are processed. Late
    rows for a night that is no longer in the input are merged into its existing sketch.
    """
    inputs = Inputs(spark, in_dir, settings)
    table = Outputs(spark, out_dir).dated_table("roster_sketches", "export_date")
    input_summaries = views.roster_input_summaries(inputs)
    late_dates = find_late_arrival_dates(
        table.current(), input_summaries, settings.redo_dates
    )

    def build_sketches(dates: list[date]) -> DataFrame:
        rosters = filter_by_dates(views.nightly_rosters(inputs), "export_date", dates)
        sketch = hll_sketch_agg("email", HLL_LOG_REGISTERS).alias("sketch")
        sketches = inputs.tiers.named(
            rosters.groupBy("export_date", "tier_rank").agg(sketch)
        )
        if merge_dates := {*late_dates} & {*dates}:
            grouped = sketches.unionByName(table.read_dates(merge_dates)).groupBy(
                "export_date", "tier"
            )
            return grouped.agg(hll_union_agg("sketch").alias("sketch"))
        return sketches

    table.refresh(input_summaries, build_sketches, settings.redo_dates)
    week_window = (
        Window.partitionBy("tier").orderBy(unix_date("export_date")).rangeBetween(-6, 0)
    )
    return (
        table.read()
        .withColumn("tier", explode(array("tier", lit("all"))))
        .groupBy("export_date", "tier")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "export_date",
            "tier",
            hll_sketch_estimate("sketch").alias("night_estimate"),
            hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
                "week_estimate"
            ),
        )
    )


def approx_distinct_senders(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct senders per recipient and tier."""
    inputs = Inputs(spark, in_dir, settings)
    recipient = normalize_or_null(col("recipient_email")).alias("recipient")
    mail = views.mail_log(inputs).filter("inbound").select("sender", recipient).dropna()
    estimate = hll_sketch_estimate(hll_sketch_agg("sender", HLL_LOG_REGISTERS))
    return (
        with_sender_entry(mail, views.live_lists(inputs))
        .groupBy("recipient", inputs.tiers.name_or_none())
        .agg(estimate.alias("sender_estimate"))
    )


def approx_list_prefilter(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the live lists as a Bloom filter, ``member_filter``, and probe it for each sender.

    The filter contains no plaintext addresses and has no false negatives.
    """
    inputs = Inputs(spark, in_dir, settings)
    table = Outputs(spark, out_dir).table("member_filter")
    num_blocks = bloom.required_blocks(views.live_lists(inputs).count())
    blocks = bloom.build_filter(views.live_entries(inputs), "email", num_blocks)
    table.replace(blocks, notes={"size": num_blocks})

    version = table.current()
    mail = views.inbound_mail(inputs, "sender").dropna(subset="sender")
    senders = mail.groupBy("sender").agg(count("*").alias("message_count"))
    return bloom.probe_filter(
        senders, "sender", table.read(version), version.notes["size"]
    )


def approx_heavy_senders(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find heavy-hitter senders and domains among the inbound rows in a single scan.

    Uses frequent-item sketches to avoid shuffling every distinct sender.
    """
    mail = views.mail_log(Inputs(spark, in_dir, settings))
    valid_inbound = mail.filter(col("inbound") & is_address(col("sender_email")))
    merge_group = (spark_partition_id() % HEAVY_HITTER_MERGE_GROUPS).alias(
        "merge_group"
    )
    sketch = expr(f"approx_top_k_accumulate(item, {HEAVY_HITTERS_TRACKED})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {HEAVY_HITTERS_READ})"
    )
    return (
        valid_inbound.select(merge_group, "sender")
        .withColumn("domain", extract_domain(col("sender")))
        .unpivot("merge_group", ["sender", "domain"], "kind", "item")
        .groupBy("kind", "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("kind")
        .agg(top_k.alias("top"), F.sum("rows").alias("rows"))
        .select("kind", "rows", inline("top").alias("item", "count_estimate"))
        .filter(col("count_estimate") >= HEAVY_HITTER_MIN_SHARE * col("rows"))
        .drop("rows")
    )


def approx_log_delay_quantiles(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily quantiles of inbound mail's delay in reaching the rule service, in seconds."""
    delay = seconds_between(col("ts"), col("logged_at")).cast("double").alias("delay")
    mail = views.inbound_mail(Inputs(spark, in_dir, settings), "mail_date", delay)
    quantiles = percentile_approx("delay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return mail.groupBy("mail_date").agg(
        count("*").alias("message_count"),
        count_if(col("delay") > SLOW_SECONDS).alias("over_five_minutes"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )
