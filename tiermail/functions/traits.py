"""Feature hashing that represents a message as an array of feature indices.

A feature is one value of a feature type, such as a subject word or an attachment extension. Each
type is hashed into its own index range, so the model size is fixed regardless of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    concat,
    hour,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract_all,
    transform,
)

from tiermail.functions.constants import typed_array

CONTENT_FEATURE_TYPES = ("language", "link", "attachment")
FEATURE_TYPES = (*CONTENT_FEATURE_TYPES, "domain", "rule", "hour")
FEATURES_PER_TYPE = 2**17

# File types that run code when opened.
EXECUTABLE_TYPES = (
    "bat",
    "cmd",
    "exe",
    "hta",
    "jar",
    "js",
    "lnk",
    "msi",
    "ps1",
    "scr",
    "vbs",
)


def extract_content_features(
    subject: Column, link_hosts: Column, attachment_names: Column
) -> Column:
    """Return hashed features for subject words, link host words and attachment extensions.

    Hosts are split into words because campaigns rotate hosts far faster than the words in them.
    """
    return concat(
        _hash_features("language", _extract_words(subject)),
        _hash_features("link", _extract_words(array_join(link_hosts, " "))),
        _hash_features("attachment", _extract_file_extensions(attachment_names)),
    )


def extract_context_features(
    sender_domain: Column, rule_names: Column, ts: Column
) -> Column:
    """Return hashed features for sender domain words, matched rules and the arrival hour."""
    return concat(
        _hash_features("domain", _extract_words(sender_domain)),
        _hash_features("rule", rule_names),
        _hash_features("hour", array(hour(ts).cast("string"))),
    )


def is_feature_type(feature: Column, feature_type: str) -> Column:
    """Return whether a feature index belongs to the given feature type."""
    offset = FEATURE_TYPES.index(feature_type) * FEATURES_PER_TYPE
    return feature.between(offset, offset + FEATURES_PER_TYPE - 1)


def has_executable(attachment_names: Column) -> Column:
    """Return whether any attachment has an executable file extension. Never null."""
    has_match = arrays_overlap(
        _extract_file_extensions(attachment_names), typed_array(EXECUTABLE_TYPES)
    )
    return has_match.eqNullSafe(True)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\pL++"), 0)


def _extract_file_extensions(names: Column) -> Column:
    return regexp_extract_all(lower(array_join(names, "\n")), lit(r"(?m)\.(\w++)\h*+$"))


def _hash_features(feature_type: str, values: Column) -> Column:
    # The absence of links or attachments is also a signal, so it gets its own feature.
    terms = coalesce(nullif(values, typed_array([])), typed_array([""]))
    offset = FEATURE_TYPES.index(feature_type) * FEATURES_PER_TYPE
    indices = transform(
        terms, lambda term: offset + pmod(F.hash(term), FEATURES_PER_TYPE)
    )
    return array_distinct(indices)
