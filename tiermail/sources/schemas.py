"""Explicit schemas for the input tables, used instead of schema inference."""

from collections.abc import Iterable

from tiermail.errors import InputError

MIME_PARTS_TYPE = (
    "ARRAY<STRUCT<content_type: STRING, filename: STRING, payload: BINARY>>"
)
RULE_HITS_TYPE = "ARRAY<STRUCT<name: STRING>>"

_ENVELOPE_SCHEMA = "mail_seq BIGINT, branch_id BIGINT, received_at TIMESTAMP_NTZ, sender STRING, subject STRING"

TABLE_SCHEMAS = {
    "accounts": "account_id BIGINT, code_id BIGINT, status_id INT, branch_id BIGINT",
    "registrations": "account_id BIGINT, email STRING",
    "account_codes": "code_id BIGINT, description STRING",
    "tiers": (
        "tier STRING, priority INT, list_name STRING, subject STRING, list_id_override STRING,"
        " rule_name STRING, banner_title STRING, banner_body STRING"
    ),
    "tier_codes": "code_id BIGINT, tier STRING",
    "list_catalog": "catalog_pos BIGINT, list_id STRING, list_name STRING",
    "inbox_mail": f"{_ENVELOPE_SCHEMA}, content BINARY",
    "report_mail": f"{_ENVELOPE_SCHEMA}, mime_parts {MIME_PARTS_TYPE}",
    "roster_rows": "export_date DATE, tier STRING, raw_email STRING",
    "list_entries": "list_name STRING, entry STRING",
    "messages": (
        "message_id BIGINT, ts TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, inbound BOOLEAN,"
        " sender_email STRING, recipient_email STRING, subject STRING, link_hosts ARRAY<STRING>,"
        f" attachment_names ARRAY<STRING>, verdict STRING, other_rules {RULE_HITS_TYPE}"
    ),
    "message_feed": "feed_seq BIGINT, logged_at TIMESTAMP_NTZ, doc STRING",
}

# Tables sourced from the library system's database.
DATABASE_TABLES = ("accounts", "registrations", "account_codes")

# Schema of a JSON document in the message feed.
FEED_DOCUMENT_SCHEMA = (
    "id BIGINT, received STRING, type STRUCT<inbound: BOOLEAN>,"
    " sender STRUCT<email: STRUCT<email: STRING>>, subject STRING,"
    " ml STRUCT<attack_score: STRUCT<verdict: STRING>>,"
    f" triage STRUCT<flagged_rules: {RULE_HITS_TYPE}>"
)


def require_columns(table: str, required: Iterable[str], actual: Iterable[str]) -> None:
    """Raise ``InputError`` listing any missing required columns. Matching is case-insensitive."""
    present = set(map(str.lower, actual))
    if missing := sorted(name for name in required if name.lower() not in present):
        raise InputError(f"The table {table} lacks: {', '.join(missing)}")
