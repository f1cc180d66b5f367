"""JDBC reader for the account tables in the library system's database."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tiermail.errors import InputError
from tiermail.sources.schemas import require_columns

# Each partition opens a connection, so cap them to limit load on the production database.
NUM_CONNECTIONS = 16
_JDBC_PROPERTIES = {"fetchsize": "10000"}


def read_database_table(
    spark: SparkSession, url: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read a table or view that must contain ``columns``, range-partitioned on the first one."""
    try:
        source_columns = spark.read.jdbc(url, table).columns
    except (Py4JJavaError, PySparkException) as error:
        raise InputError(f"The database has no readable table {table}") from error
    require_columns(table, columns, source_columns)

    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    partition_col = next(
        name for name in source_columns if name.lower() == columns[0].lower()
    )
    quoted_col = dialect.quoteIdentifier(partition_col)
    bounds_query = f"(SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(url, bounds_query).first()
    return spark.read.jdbc(
        url,
        table,
        column=partition_col,
        lowerBound=int(lower_bound or 0),
        upperBound=int(upper_bound or 0),
        numPartitions=NUM_CONNECTIONS,
        properties=_JDBC_PROPERTIES,
    )
