"""Parallel JDBC reads and writes for relational database tables."""

import re

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegralType

from ratewood.functions.values import finite_or_null, quoted

MAX_CONNECTIONS_KEY = "spark.ratewood.jdbc.connections"
DEFAULT_CONNECTIONS = 8
ROWS_PER_BATCH = 10_000
MAX_WRITE_ATTEMPTS = 3

# Spark reports a missing table as one of these errors, depending on the database's error code.
_TABLE_NOT_FOUND_PATTERN = re.compile(
    "TABLE_OR_VIEW_NOT_FOUND|JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR"
)


def _get_max_connections(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_CONNECTIONS_KEY, str(DEFAULT_CONNECTIONS)))


def _fetch_first_row(spark: SparkSession, url: str, sql: str) -> tuple:
    return tuple(spark.read.format("jdbc").options(url=url, query=sql).load().first())


def _get_jdbc_dialect(spark: SparkSession, url: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)


def table_exists(spark: SparkSession, url: str, table: str) -> bool:
    """Return whether the table exists. Other errors, such as failed authentication, propagate."""
    try:
        spark.read.jdbc(url, table)
    except (Py4JJavaError, AnalysisException) as error:
        if _TABLE_NOT_FOUND_PATTERN.search(str(error)):
            return False
        raise
    return True


def read_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read a full table, range-partitioned on its first integer column.

    The database computes the bounds. Rows with a null in that column go to the first partition.
    """
    reader = spark.read.format("jdbc").options(
        url=url, dbtable=table, fetchsize=ROWS_PER_BATCH
    )
    df = reader.load()
    partition_column = next(
        (f.name for f in df.schema if isinstance(f.dataType, IntegralType)), None
    )
    if partition_column is None:
        return df
    quoted_column = _get_jdbc_dialect(spark, url).quoteIdentifier(partition_column)
    lower_bound, upper_bound = _fetch_first_row(
        spark,
        url,
        f"SELECT min({quoted_column}) AS lo, max({quoted_column}) AS hi FROM {table}",
    )
    if lower_bound is None:
        return df
    return reader.options(
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=_get_max_connections(spark),
    ).load()


def write_table(df: DataFrame, url: str, table: str, *, replace: bool = False) -> None:
    """Create a table, writing NaN and infinity as null because SQL databases cannot store them.

    Each task commits one transaction. A task retried after its commit would insert duplicate
    rows, so the table is rewritten if the final row count does not match.
    """
    spark = df.sparkSession
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    sanitized_df = df.withColumns(
        {name: finite_or_null(quoted(name)) for name in double_columns}
    )
    writer = sanitized_df.write.options(
        batchsize=ROWS_PER_BATCH, numPartitions=_get_max_connections(spark)
    )
    expected_count = df.count()
    for attempt in range(MAX_WRITE_ATTEMPTS):
        writer.jdbc(
            url, table, mode="overwrite" if replace or attempt else "errorifexists"
        )
        (actual_count,) = _fetch_first_row(
            spark, url, f"SELECT count(*) AS n FROM {table}"
        )
        if actual_count == expected_count:
            return
    raise RuntimeError(
        f"table {table} holds {actual_count} rows instead of {expected_count}; replace it"
    )
