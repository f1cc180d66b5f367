"""Jobs that parse, route and validate report emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_and,
    bool_or,
    col,
    count_if,
    desc,
    explode,
    lit,
    sha2,
    when,
)

from tiermail.functions import attachments
from tiermail.functions.addresses import count_at_signs
from tiermail.functions.constants import typed_array
from tiermail.operators import lists, reports
from tiermail.operators.joins import lookup_join
from tiermail.operators.nights import count_rows_by_date
from tiermail.operators.ordering import with_row_number, with_running_max
from tiermail.operators.reports import ROSTER_KEY
from tiermail.plans import views
from tiermail.settings import DEFAULTS, Settings
from tiermail.sources.inputs import Inputs
from tiermail.sources.mime import parse_mail
from tiermail.sources.outputs import LEDGER_TABLE, Outputs
from tiermail.sources.roster_csv import HEADER


def report_mail_scan(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the raw inbox into ``mail_parts`` and return each part's metadata, size and hash."""
    mail = (
        Inputs(spark, in_dir, settings)
        .table("inbox_mail")
        .select("mail_seq", "content")
    )
    parts = reports.explode_mime_parts(parse_mail(mail))
    stored_parts = Outputs(spark, out_dir).table("mail_parts").replace(parts)
    digest = sha2("payload", 256).alias("payload_sha256")
    return stored_parts.select("*", reports.payload_bytes(), digest).drop("payload")


def report_subject_route(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Route archived emails to tiers by subject and rank them by recency per branch and tier.

    The report with ``recency`` 1 is the latest, which is the one a sync would use.
    """
    inputs = Inputs(spark, in_dir, settings)
    routed = reports.route_to_tiers(inputs.table("report_mail"), inputs.tiers)
    ranked = with_row_number(
        routed.select("mail_seq", *ROSTER_KEY), "recency", desc("mail_seq"), ROSTER_KEY
    )
    return ranked.select(
        "mail_seq",
        inputs.tiers.attribute("tier"),
        "branch_id",
        col("recency").cast("int"),
    )


def tier_report_status(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the status of the latest archived report for each branch and tier."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    mail = inputs.table("report_mail")
    report_cols = {
        "part_index": col("part_index"),
        "payload_bytes": reports.payload_bytes(),
        "report_status": reports.report_status(),
    }
    latest_reports = reports.select_latest_reports(
        reports.with_attachment(mail), tiers, **report_cols
    )
    return (
        reports.expected_rosters(mail, tiers)
        .join(latest_reports, ROSTER_KEY, "left")
        .fillna({"reports_found": 0, "report_status": "no_mail"})
        .select(
            "branch_id",
            tiers.attribute("tier"),
            "reports_found",
            "mail_seq",
            *report_cols,
        )
    )


def report_attachment_decode(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Decode the first CSV attachment of each archived email as strict UTF-8.

    Invalid attachments get a null ``csv_text`` and are quarantined in ``undecodable_attachments``.
    """
    mail = (
        Inputs(spark, in_dir, settings)
        .table("report_mail")
        .select("mail_seq", "mime_parts")
    )
    csv_attachments = reports.with_attachment(mail.filter(reports.has_csv()))
    payload = col("payload")
    quarantine = Outputs(spark, out_dir).table("undecodable_attachments")
    quarantine.replace(csv_attachments.filter(~attachments.is_utf8(payload)))
    return csv_attachments.select(
        "mail_seq",
        "part_index",
        "filename",
        reports.payload_bytes(),
        attachments.has_bom(payload).alias("had_bom"),
        attachments.is_utf8(payload).alias("valid_utf8"),
        attachments.decode(payload).alias("csv_text"),
    )


def report_csv_rows(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each archived email's CSV attachment into rows with the raw first-column value."""
    mail = Inputs(spark, in_dir, settings).table("report_mail")
    return reports.parse_csv_records(
        reports.with_attachment(mail).select("mail_seq", "payload")
    )


def report_retire(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append archived reports to the ``retired_mail`` ledger and return each email's disposition.

    An email is ``chosen`` if it is its branch's latest report for any tier, ``superseded`` if it
    matches a tier but is not the latest, and ``pending`` if it is not a report. Later runs append
    only emails that are not already in the ledger.
    """
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    mail = inputs.table("report_mail")
    ledger = Outputs(spark, out_dir).table(LEDGER_TABLE)
    pending = ledger.unseen(mail, "mail_seq")
    retired = ledger.append(reports.build_ledger_rows(pending, tiers))
    latest_reports = (
        reports.select_latest_reports(mail, tiers).select("mail_seq").distinct()
    )
    match_count = array_size(
        array_compact(tiers.ranks_where(reports.subject_matches_tier))
    )
    disposition = (
        when(col("chosen"), "chosen")
        .when(col("matched_tiers") > 0, "superseded")
        .otherwise("pending")
    )
    return (
        mail.select("mail_seq", "branch_id", match_count.alias("matched_tiers"))
        .join(
            retired.select("mail_seq", lit(True).alias("retired")), "mail_seq", "left"
        )
        .join(latest_reports.withColumn("chosen", lit(True)), "mail_seq", "left")
        .fillna(False)
        .withColumn("disposition", disposition)
        .drop("chosen")
    )


def report_validation(
    spark: SparkSession,
    in_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate archived reports as single-column UTF-8 CSV with a header and one address per row.

    Overwrites ``report_validation`` with all results and ``report_findings`` with the failures.
    The ``result`` column names the first failed check.
    """
    inputs = Inputs(spark, in_dir, settings)
    outputs = Outputs(spark, out_dir)
    report_mail = reports.with_attachment(
        reports.filter_report_mail(inputs.table("report_mail"), inputs.tiers)
    )
    with_status = report_mail.select("mail_seq", reports.report_status(), "payload")
    is_header = (col("record_no") == 1) & (col("raw") == HEADER)
    counts = {
        "records": F.count("record_no"),
        "wide_records": count_if(col("field_count") > 1),
        "bad_addresses": count_if(~is_header & (count_at_signs(col("raw")) != 1)),
    }
    is_readable = ~col("report_status").isin("no_csv", "bad_encoding")
    result = (
        when(~is_readable, col("report_status"))
        .when(counts["records"] == 0, "empty")
        .when(~bool_or(is_header), "no_header")
        .when(counts["wide_records"] > 0, "extra_columns")
        .when(counts["bad_addresses"] > 0, "bad_addresses")
        .otherwise("ok")
    )
    count_cols = [
        when(is_readable, count).alias(name) for name, count in counts.items()
    ]
    per_mail = reports.parse_csv_records(with_status, keep_empty=True).groupBy(
        "mail_seq", "report_status"
    )
    results = per_mail.agg(*count_cols, result.alias("result")).drop("report_status")

    stored_results = outputs.table("report_validation").replace(results)
    outputs.table("report_findings").replace(
        stored_results.filter(col("result") != "ok")
    )
    return stored_results


def report_arrival_audit(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify reports per export date, branch and tier: on time for the sync, late or missing."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    mail = inputs.table("report_mail").withColumn(
        "night", reports.export_night(settings)
    )
    export_dates = sorted(
        count_rows_by_date(reports.filter_report_mail(mail, tiers), "night")
    )
    arrivals = (
        reports.route_to_tiers(mail, tiers)
        .groupBy("night", *ROSTER_KEY)
        .agg(
            F.count("*").alias("reports"), F.min("received_at").alias("first_received")
        )
    )
    first_received = col("first_received")
    status = (
        when(first_received.isNull(), "missing")
        .when(reports.is_before_sync(first_received, settings), "on_time")
        .otherwise("late")
    )
    return (
        reports.expected_rosters(mail, tiers)
        .withColumn("night", explode(typed_array(export_dates, "date")))
        .join(arrivals, ["night", *ROSTER_KEY], "left")
        .select(
            "night", "branch_id", tiers.attribute("tier"), "reports", first_received
        )
        .fillna({"reports": 0})
        .withColumn("status", status)
    )


def report_sender_audit(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find reports not sent by the report server, and the trusted report each would supersede.

    ``Settings.trusted_reports_only`` excludes these untrusted reports from syncs.
    """
    inputs = Inputs(spark, in_dir, settings)
    flags = {"trusted": reports.is_trusted(settings), "has_csv": reports.has_csv()}
    mail = inputs.table("report_mail").withColumns(flags)
    routed = reports.route_to_tiers(mail, inputs.tiers).select(
        *ROSTER_KEY, "mail_seq", "sender", *flags
    )
    trusted = col("trusted")
    mail_seq = col("mail_seq")
    affected_rosters = (
        routed.groupBy(*ROSTER_KEY)
        .agg(
            F.max(mail_seq).alias("newest_seq"), bool_and(trusted).alias("all_trusted")
        )
        .filter(~col("all_trusted"))
    )
    affected_reports = lookup_join(routed, affected_rosters, ROSTER_KEY, "inner")
    with_displaced_seq = with_running_max(
        affected_reports, "displaced_seq", when(trusted, mail_seq), mail_seq, ROSTER_KEY
    )
    return with_displaced_seq.filter(~trusted).select(
        mail_seq,
        inputs.tiers.attribute("tier"),
        "branch_id",
        "sender",
        "has_csv",
        (mail_seq == col("newest_seq")).alias("is_newest"),
        "displaced_seq",
    )


def forged_report_impact(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare lists built from all archived reports with lists built from trusted reports only.

    An ``injected`` address is listed only because of a report not sent by the report server, and
    all its messages would be classified as Benign. A ``missing`` address was dropped because an
    untrusted report superseded a trusted one.
    """
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    mail = inputs.table("report_mail")
    trusted_lists, published_lists = (
        reports.build_disjoint_lists(
            reports.load_latest_reports(source_mail, tiers), settings
        )
        for source_mail in (mail.filter(reports.is_trusted(settings)), mail)
    )
    return lists.find_tier_mismatches(
        trusted_lists, published_lists, surplus="injected"
    ).select(
        "email",
        tiers.attribute("tier", "expected_rank").alias("genuine_tier"),
        tiers.attribute("tier").alias("published_tier"),
        "issue",
    )


def report_source_coverage(
    spark: SparkSession, in_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing and extra addresses in each branch's latest inbox reports vs. its accounts."""
    inputs = Inputs(spark, in_dir, settings)
    tiers = inputs.tiers
    mail = inputs.table("inbox_mail")
    delivered = reports.extract_addresses(reports.load_latest_reports(mail, tiers))
    comparison = lists.compare_keys(
        views.source_rosters(inputs),
        lists.exclude_staff(delivered, settings.staff_domain),
        [*ROSTER_KEY, "email"],
    )
    in_source = col("in_left")
    in_report = col("in_right")
    coverage = comparison.groupBy(*ROSTER_KEY).agg(
        count_if(in_source).alias("expected"),
        count_if(in_report).alias("delivered"),
        count_if(~in_report).alias("missing"),
        count_if(~in_source).alias("extra"),
    )
    branches = (
        inputs.table("accounts").select("branch_id").union(mail.select("branch_id"))
    )
    expected = reports.expected_rosters(branches, tiers)
    return tiers.named(expected.join(coverage, ROSTER_KEY, "left").fillna(0))
