"""Column expressions for extracting the host and visible text of a web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# HTML elements that start or end a line of text.
BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|"
    "main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
# The most common HTML entities. The ampersand comes last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

# Each full markup pattern starts with a literal "<", so the regex skips text between tags quickly.
_HIDDEN = r"(?is:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_INLINE_TAG = rf"(?!/?(?i:{BLOCK_TAGS})\b)[a-zA-Z/!?][^<>]*+>"
_INVISIBLE = f"<(?:{_HIDDEN}|{_INLINE_TAG})"
_TAG_PATTERN = r"<[a-zA-Z/][^<>]*+>\s*+"
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"
)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text as newline-separated blocks, excluding scripts, styles and comments.

    Tolerates malformed HTML. Returns null for null input.
    """
    blocks = split(regexp_replace(html, _INVISIBLE, ""), _TAG_PATTERN)
    return array_join(transform(array_remove(blocks, ""), _decode_entities), "\n")


def _decode_entities(block: Column) -> Column:
    text = block
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return when(block.contains("&"), text).otherwise(block)
