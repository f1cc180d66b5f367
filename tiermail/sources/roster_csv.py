"""Read and write rosters as single-column CSV files (RFC 4180, UTF-8), partitioned by tier."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from tiermail.functions.constants import typed_array
from tiermail.sources.files import Folder

HEADER = "EmailAddress"
LINE_END = "\r\n"

# With ``lineSep`` set to CRLF, the reader also rewrites CRLF inside values. With LF, it skips the
# CR after a closing quote. The default ``charToEscapeQuoteEscaping`` drops a NUL before a quote.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# The lower 33 bits of ``monotonically_increasing_id`` are the row index within a partition.
_ROWS_PER_PARTITION = 2**33


def write_rosters(rosters_df: DataFrame, tier_names: Iterable[str], path: str) -> None:
    """Write the given tiers' ``(tier, email)`` rows to ``tier=<name>`` partitions at a new path.

    Addresses are sorted ascending across a tier's files in filename order. An empty tier gets a
    header-only file. Records are formatted manually because Spark's CSV writer alters line breaks
    inside values when the line separator is CRLF.
    """
    spark = rosters_df.sparkSession
    email = col("email")
    headers_df = spark.range(1, numPartitions=1).select(
        explode(typed_array(tier_names)).alias("tier")
    )
    sorted_df = headers_df.unionByName(rosters_df, allowMissingColumns=True).orderBy(
        "tier", email
    )
    # The ID check must come first: the counter only increments on rows where it is evaluated.
    needs_header = (
        monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    ) | email.isNull()
    quoted = concat(lit('"'), replace(email, lit('"'), lit('""')), lit('"'))
    lines_df = sorted_df.select(
        "tier", concat_ws(LINE_END, when(needs_header, f'"{HEADER}"'), quoted)
    )
    lines_df.write.partitionBy("tier").option("maxRecordsPerFile", 0).text(
        path, lineSep=LINE_END
    )
    for partition_name in Folder(spark, path).names():
        Folder(spark, f"{path}/{partition_name}").name_text_files(".csv")


def read_rosters(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster export as ``(tier, raw_email)``, preserving values exactly as written."""
    schema = f"{HEADER} STRING, tier STRING"
    rosters_df = spark.read.csv(
        path, schema, header=True, multiLine=True, **_CSV_OPTIONS
    )
    return rosters_df.select("tier", col(HEADER).alias("raw_email"))
