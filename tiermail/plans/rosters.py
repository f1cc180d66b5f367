"""Jobs that clean, compare and track the history of ingested nightly roster rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    get,
    lead,
    nullifzero,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
)

from tiermail.functions.addresses import is_address, is_staff, normalize
from tiermail.operators import history, lists
from tiermail.operators.nights import ExportCalendar, filter_by_dates
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.outputs import Outputs
from tiermail.sources.scratch import cached
from tiermail.sources.stored import (
    find_late_arrival_dates,
    build_date_metadata,
    get_processed_dates,
    find_stale_dates,
)

# A roster's size is expected to fall within these percentages of its trailing median.
BASELINE_DAYS = 7
MIN_PERCENT = 80
MAX_PERCENT = 120


def roster_clean(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Normalise and deduplicate roster addresses per export date and tier, excluding staff.

    Unknown tiers are allowed. Overwrites ``clean_rosters`` with the result and ``staff_skipped``
    with the number of excluded staff rows.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    address_counts = (
        lists.normalize_addresses(inputs.table("roster_rows"), "raw_email")
        .groupBy("export_date", "tier", "email")
        .agg(count("*").alias("source_rows"))
    )
    is_staff_email = is_staff(col("email"), settings.staff_domain)
    skipped_count = F.sum(when(is_staff_email, col("source_rows")).otherwise(0)).alias(
        "staff_skipped"
    )
    with cached(address_counts):
        outputs.table("staff_skipped").replace(
            address_counts.groupBy("export_date", "tier").agg(skipped_count)
        )
        return outputs.table("clean_rosters").replace(
            address_counts.filter(~is_staff_email)
        )


def priority_dedup(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate addresses per export date, keeping the highest-priority tier.

    This ensures a sender gets one banner. ``removed`` counts the other tiers the address was in.
    """
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    return lists.aggregate_tier_membership(
        views.nightly_rosters(inputs), tiers, "export_date"
    ).select(
        "export_date",
        "email",
        tiers.attribute("tier"),
        tiers.attribute("priority"),
        (lists.tier_membership_count() - 1).alias("removed"),
    )


def shadowed_memberships(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the memberships overridden by a higher-priority tier on each export date."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    membership = lists.aggregate_tier_membership(
        views.nightly_rosters(inputs), tiers, "export_date"
    )
    overlapping = membership.filter(
        lists.tier_membership_count() > 1
    ).withColumnRenamed("tier_rank", "best_rank")
    rank = col("tier_rank")
    shadowed = tiers.spread(overlapping).filter(
        lists.is_in_tier(rank) & (rank > col("best_rank"))
    )
    winning_tier = tiers.attribute("tier", "best_rank").alias("winning_tier")
    return shadowed.select(
        "export_date", tiers.attribute("tier"), "email", winning_tier
    )


def tier_overlap_matrix(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute intersection, difference and union sizes for each pair of tiers per export date."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    # Pre-aggregate by membership pattern so that only a few rows are exploded into tier pairs.
    membership_flags = array(*map(lists.is_in_tier, range(len(tiers)))).cast(
        "array<boolean>"
    )
    pattern_counts = (
        _aggregate_all_roster_rows(inputs)
        .groupBy("export_date", membership_flags.alias("holders"))
        .agg(
            count_if(~is_staff(col("email"), settings.staff_domain)).alias("addresses")
        )
    )
    in_higher = col("in_higher")
    in_lower = col("in_lower")
    overlap_conditions = {
        "in_both": in_higher & in_lower,
        "only_higher": in_higher & ~in_lower,
        "only_lower": in_lower & ~in_higher,
        "in_either": in_higher | in_lower,
    }
    count_cols = [
        F.sum(when(condition, col("addresses")).otherwise(0)).alias(name)
        for name, condition in overlap_conditions.items()
    ]
    return (
        pattern_counts.select("*", posexplode("holders").alias("higher", "in_higher"))
        .select("*", posexplode("holders").alias("lower", "in_lower"))
        .filter(
            tiers.attribute("priority", "higher") < tiers.attribute("priority", "lower")
        )
        .groupBy(
            "export_date",
            tiers.attribute("tier", "higher").alias("higher_tier"),
            tiers.attribute("tier", "lower").alias("lower_tier"),
        )
        .agg(*count_cols)
    )


def tier_counts(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count roster rows by outcome: invalid address, staff, duplicate, shadowed or published."""
    inputs = Inputs(spark, in_dir, settings)
    counts = lists.count_outcomes(
        _aggregate_all_roster_rows(inputs), settings.staff_domain, "export_date"
    )
    return inputs.tiers.named(counts)


def roster_size_guard(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each roster's size with its median over the preceding week to detect broken exports.

    Dates without an export are reported as ``empty``. Empty rosters are excluded from the baseline.
    """
    counts = tier_counts(spark, in_dir, settings)
    # From here on there is one row per date and tier.
    date_window = Window.partitionBy("tier").orderBy("export_date")
    export_date = col("export_date")
    cleaned = col("cleaned")
    baseline = col("baseline")
    gap_end_date = coalesce(
        date_sub(lead(export_date).over(date_window), 1), export_date
    )
    daily_counts = (
        counts.withColumn("days", sequence(export_date, gap_end_date))
        .select("tier", cleaned, posexplode("days").alias("offset", "export_date"))
        .withColumn("cleaned", when(col("offset") == 0, cleaned).otherwise(0))
    )
    trailing_sizes = collect_list(nullifzero(cleaned)).over(
        date_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    sample_count = array_size("week")
    median = (
        get("week", shiftright(sample_count - 1, 1))
        + get("week", shiftright(sample_count, 1))
    ) / 2
    status = (
        when(cleaned == 0, "empty")
        .when(baseline.isNull(), "no_baseline")
        .when(cleaned * 100 < baseline * MIN_PERCENT, "shrunk")
        .when(cleaned * 100 > baseline * MAX_PERCENT, "grown")
        .otherwise("ok")
    )
    return (
        daily_counts.withColumn("week", sort_array(trailing_sizes))
        .select(export_date, "tier", cleaned, median.alias("baseline"))
        .withColumn("status", status)
    )


def membership_history(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each address's list membership intervals, since syncs overwrite the lists.

    Export dates that are new, changed or listed in ``Settings.redo_dates`` are merged into
    ``membership_history``. Previously processed dates need not remain in the input: late-arriving
    rows for such a date are added to its stored data, which only a full export replaces.
    """
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    redo_dates = settings.redo_dates
    table = Outputs(spark, out_dir).table("membership_history")
    version = table.current()
    stored_history = table.read_if_any()
    input_summaries = views.roster_input_summaries(inputs)
    stale_dates = find_stale_dates(version, input_summaries, redo_dates)
    if stored_history is not None and not stale_dates:
        return stored_history

    rosters = views.nightly_rosters(inputs)
    if late_dates := find_late_arrival_dates(version, input_summaries, redo_dates):
        rosters = rosters.unionByName(
            tiers.ranked(history.get_lists_as_of(stored_history, late_dates))
        )
    published = tiers.named(
        lists.keep_best_tier(
            filter_by_dates(rosters, "export_date", stale_dates), "export_date"
        )
    )
    merged = history.merge_nights(
        stored_history,
        published,
        stale_dates,
        ExportCalendar(get_processed_dates(version) + stale_dates),
    )
    return table.replace(
        merged,
        notes=build_date_metadata(version, input_summaries, stale_dates, redo_dates),
    )


def tier_transitions(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count addresses added, removed, retained or moved between lists since the previous export."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    calendar = views.export_calendar(inputs)
    transitions = history.get_nightly_transitions(
        views.nightly_rosters(inputs), calendar
    )
    counts = transitions.groupBy("night", "from_rank", "to_rank").count()
    return counts.select(
        calendar.date_of(col("night") + 1).alias("export_date"),
        tiers.name_or_none("from_rank").alias("from_tier"),
        tiers.name_or_none("to_rank").alias("to_tier"),
        col("count").alias("addresses"),
    )


def _aggregate_all_roster_rows(inputs: Inputs) -> DataFrame:
    """Aggregate tier membership over all rows, so dates with no valid addresses still appear."""
    raw_email = col("raw_email")
    roster_rows = inputs.table("roster_rows").select(
        "export_date",
        inputs.tiers.rank_of(col("tier")).alias("tier_rank"),
        when(is_address(raw_email), normalize(raw_email)).alias("email"),
    )
    return lists.aggregate_tier_membership(roster_rows, inputs.tiers, "export_date")
