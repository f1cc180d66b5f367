"""Email address normalization and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    trim,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_TOKEN_SEPARATORS = r"[,;<> \t\r\n]+"


def normalize(value: Column) -> Column:
    """Lowercase an address and trim surrounding whitespace for comparison."""
    # Trimming a character set is slow, so skip it when both ends are visible ASCII.
    last_byte = substring(value.cast("binary"), -1, 1)
    is_trimmed = value.between("!", "~") & last_byte.between(b"!", b"~")
    return lower(when(is_trimmed, value).otherwise(btrim(value, lit(WHITE_SPACE))))


def normalize_or_null(value: Column) -> Column:
    """Apply ``normalize`` and convert blanks to null so they never match as join keys."""
    return nullif(normalize(value), lit(""))


def normalize_for_export(value: Column) -> Column:
    """Lowercase an address for roster export, trimming spaces but no other whitespace."""
    return lower(trim(value))


def is_present(value: Column) -> Column:
    """Check whether a value contains anything other than spaces. Never returns null."""
    return value.isNotNull() & (trim(value) != "")


def is_address(value: Column) -> Column:
    """Check whether a value contains ``@``, which excludes headers, blanks and most notes."""
    return value.contains("@")


def is_staff(email: Column, staff_domain: str) -> Column:
    """Check whether a lowercased address is in the staff domain, excluding subdomains."""
    return email.endswith("@" + staff_domain.lower())


def count_at_signs(value: Column) -> Column:
    """Count the ``@`` characters in a value."""
    return octet_length(value) - octet_length(replace(value, lit("@")))


def extract_domain(email: Column) -> Column:
    """Return the text after the last ``@``, or null if there is no ``@``."""
    return when(is_address(email), substring_index(email, "@", -1))


def split_address_tokens(entry: Column) -> Column:
    """Split a field that may contain several addresses or a display name into distinct tokens."""
    return array_distinct(split(entry, _TOKEN_SEPARATORS))


def strip_plus_tag(email: Column) -> Column:
    """Convert ``ann+tag@host`` to ``ann@host``. Returns null unless there is exactly one ``@``."""
    return when(
        count_at_signs(email) == 1, regexp_replace(email, r"^([^+@]*+)\+[^@]*+", "$1")
    )


def classify_address_quality(
    raw_email: Column, email: Column, staff_domain: str
) -> Column:
    """Return a data quality label for an address based on its raw and normalized forms."""
    return (
        when(email.isNull(), "null")
        .when(email == "", "blank")
        .when(~is_address(email), "no_at")
        .when(is_staff(email, staff_domain), "staff")
        .when(count_at_signs(email) > 1, "several_at")
        .when(email.rlike(r'^@|@\z|[ ,;"]'), "malformed")
        .when(email != raw_email, "repaired")
        .otherwise("clean")
    )
