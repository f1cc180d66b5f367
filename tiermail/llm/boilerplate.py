"""Remove boilerplate lines that repeat across a site's pages.

A line is boilerplate for a site if the fraction of its pages containing the line exceeds a
threshold. The same line may be content on another site. Lines are counted by 64-bit hash, with
partial aggregation before the shuffle.

Regardless of site size, its boilerplate is at most ``1 / max_ratio`` times its average page length,
because each boilerplate line appears on more than ``max_ratio`` of the pages. It therefore fits in
one row that is joined to the pages, which are then filtered without exploding their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    lit,
    map_from_entries,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tiermail.errors import InputError
from tiermail.llm.columns import null_safe_key, let, pack_row
from tiermail.operators.joins import lookup_join
from tiermail.sources.scratch import materialize

MAX_RATIO = 0.05
MIN_PAGES = 3
# Number of hash buckets per site, so that each line lookup scans only a few hashes.
BUCKETS = 256

_PADDING = " \t\x0b\x0c\r"


def drop_boilerplate(
    pages: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Remove each site's boilerplate from the text column and add ``n_lines`` and ``n_dropped``.

    A line is dropped if it appears on more than ``max_ratio`` of the site's pages and on at least
    ``min_pages``. Lines are counted once per page and trimmed for comparison. Blank lines are
    always kept. If ``count_copies`` is false, a site's pages are deduplicated by text before
    counting, so that a heavily duplicated page isn't treated entirely as boilerplate.

    All rows and other columns are preserved, including duplicate rows and pages that lose every
    line. The two counts replace existing columns with the same names. Pages with a null site are
    grouped as one site. Null and empty texts are unchanged, have no lines and still count as pages.
    """
    if not 0 < max_ratio <= 1:
        raise InputError("max_ratio must be above 0 and at most 1")
    keyed = pages.select(pack_row(pages), null_safe_key(site).alias("site"))
    text = col("row")[text_column]
    counts = _count_common_lines(
        keyed.select("site", text.alias("text")), min_pages, count_copies
    )
    boilerplate = materialize(
        _group_boilerplate_by_site(counts, max_ratio), "boilerplate"
    )

    def is_content(line: Column) -> Column:
        line_hash = _line_hash(line)
        return ~array_contains(
            col("buckets")[_bucket(line_hash)], line_hash
        ).eqNullSafe(True)

    lines = when(text != "", split(text, "\n")).otherwise(array())
    filtered = let(
        lines, lambda arr: struct(size(arr).alias("n"), F.filter(arr, is_content))
    )
    result = lookup_join(keyed, boilerplate, "site", counted_in="site_pages").select(
        "row", inline(array(filtered)).alias("n_lines", "kept")
    )
    updates = {
        text_column: when(text.isNotNull(), array_join("kept", "\n")),
        "n_lines": col("n_lines"),
        "n_dropped": col("n_lines") - size("kept"),
    }
    passthrough = [
        name for name in pages.columns if name.lower() not in ("n_lines", "n_dropped")
    ]
    columns = {name: col("row")[name] for name in passthrough} | updates
    return result.select([column.alias(name) for name, column in columns.items()])


def _count_common_lines(
    pages: DataFrame, min_pages: int, count_copies: bool
) -> DataFrame:
    """Count pages per site and line hash, keeping counts of at least ``min_pages``.

    A null ``line`` is added to every page as a sentinel, so its count is the site's page total.
    """
    hashes = transform(split(coalesce("text", lit("")), "\n"), _line_hash)
    distinct_hashes = array_union(hashes, array(lit(None).cast("bigint"))).alias(
        "lines"
    )
    if count_copies:
        hashed_pages = pages.select("site", distinct_hashes)
    else:
        hashed_pages = pages.select(
            "site", distinct_hashes, xxhash64("text")
        ).distinct()
    lines = hashed_pages.select("site", explode_outer("lines").alias("line"))
    counts = lines.groupBy("site", "line").agg(count("*").alias("pages"))
    return materialize(counts.filter(col("pages") >= min_pages), "common-lines")


def _group_boilerplate_by_site(line_counts: DataFrame, max_ratio: float) -> DataFrame:
    """Return one row per site that has boilerplate, with its line hashes in ``buckets``."""
    totals = line_counts.filter("line IS NULL").select(
        "site", col("pages").alias("site_pages")
    )
    lines = lookup_join(
        line_counts.dropna(), totals, "site", "inner", counted_in="site_pages"
    )
    return (
        lines.filter(col("pages") / col("site_pages") > max_ratio)
        .groupBy("site", "site_pages", _bucket(col("line")).alias("bucket"))
        .agg(collect_list("line").alias("lines"))
        .groupBy("site", "site_pages")
        .agg(map_from_entries(collect_list(struct("bucket", "lines"))).alias("buckets"))
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_PADDING))
    return when(trimmed != "", xxhash64(trimmed))


def _bucket(line_hash: Column) -> Column:
    return pmod(line_hash, lit(BUCKETS))
