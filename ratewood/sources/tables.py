"""Read and write tables identified by a location string.

=====================  ==========================================================
``catalog:db.name``    a table in the session catalog
``jdbc:...#name``      a database table: JDBC URL, ``#``, table name
anything else          a Parquet file or directory on any Spark file system
=====================  ==========================================================

Directory writes go through `ratewood.sources.publishing`, which makes them atomic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewood.operators.prepare import conform_to_schema
from ratewood.sources import database, files, publishing
from ratewood.sources.publishing import Batch
from ratewood.workspace import staging

_CATALOG_PREFIX = "catalog:"
_JDBC_PREFIX = "jdbc:"


class TableExistsError(FileExistsError):
    """Raised when a write would overwrite an existing table without ``replace=True``."""


class IncompleteTableError(RuntimeError):
    """Raised when a directory contains files from an incomplete external write."""


def _parse_jdbc_location(location: str) -> tuple[str, str]:
    url, separator, table = location.rpartition("#")
    if not separator:
        raise ValueError("a database location ends in #<table>")
    return url, table


def has_external_files(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains data from an external writer."""
    visible_names = (
        name
        for name in files.list_names_descending(spark, directory)
        if name[0] not in "_."
    )
    return not all(map(publishing.is_version_name, visible_names))


def table_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a complete table exists at the location, ignoring uncommitted versions."""
    if location.startswith(_CATALOG_PREFIX):
        return spark.catalog.tableExists(location.removeprefix(_CATALOG_PREFIX))
    if location.startswith(_JDBC_PREFIX):
        return database.table_exists(spark, *_parse_jdbc_location(location))
    if files.is_file(spark, location) or publishing.get_latest_version(spark, location):
        return True
    if not has_external_files(spark, location):
        return False
    if not files.is_file(spark, f"{location}/_SUCCESS"):
        raise IncompleteTableError(f"{location} holds files but no finished table")
    return True


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table, selecting and casting its columns to match ``schema`` if given."""
    if location.startswith(_CATALOG_PREFIX):
        df = spark.table(location.removeprefix(_CATALOG_PREFIX))
    elif location.startswith(_JDBC_PREFIX):
        df = database.read_table(spark, *_parse_jdbc_location(location))
    else:
        df = spark.read.parquet(*_resolve_parquet_paths(spark, location))
    return df if schema is None else conform_to_schema(df, schema)


def _resolve_parquet_paths(spark: SparkSession, location: str) -> list[str]:
    if files.is_file(spark, location):
        return [location]
    if live_versions := publishing.get_live_versions(spark, location):
        return [version.path for version in live_versions]
    if has_external_files(spark, location):
        return [location]
    raise FileNotFoundError(f"no table at {location}")


def write_table(
    df: DataFrame,
    location: str,
    schema: StructType | None = None,
    *,
    replace: bool = False,
) -> None:
    """Write a DataFrame as a table, conforming it to ``schema`` if given.

    Raises:
        TableExistsError: The table exists and ``replace`` is false. Nothing is written.
    """
    spark = df.sparkSession
    df = df if schema is None else conform_to_schema(df, schema)
    if not replace and table_exists(spark, location):
        raise TableExistsError(f"table {location.rpartition('#')[2]} already exists")
    if not location.startswith((_CATALOG_PREFIX, _JDBC_PREFIX)):
        with publishing.publishing(spark, location) as version_path:
            df.write.parquet(version_path)
        return
    with staging(spark) as stage:
        # Overwriting a catalog or JDBC table drops it first. Stage the data, which may depend on it.
        df = stage(df) if replace and table_exists(spark, location) else df
        if location.startswith(_CATALOG_PREFIX):
            mode = "overwrite" if replace else "errorifexists"
            df.write.saveAsTable(location.removeprefix(_CATALOG_PREFIX), mode=mode)
        else:
            database.write_table(df, *_parse_jdbc_location(location), replace=replace)


def write_batch(
    df: DataFrame, location: str, batch: Batch, *, is_full: bool = False
) -> None:
    """Append to or overwrite a versioned table, skipping the write if the batch is committed.

    The write is idempotent, so a micro-batch replayed after a restart takes effect exactly once.
    Commits from other writers are never mistaken for this batch.
    """
    spark = df.sparkSession
    committed_batches = (
        version.batch
        for version in publishing.list_stream_versions(spark, location, batch.stream)
    )
    if next((b for b in committed_batches if b.number <= batch.number), None) != batch:
        with publishing.publishing(
            spark, location, batch, is_full=is_full
        ) as version_path:
            df.write.parquet(version_path)


def read_before_batch(
    spark: SparkSession, location: str, batch: Batch
) -> DataFrame | None:
    """Read a stream's output as of just before ``batch``, or return None if there is none."""
    live_versions = publishing.get_live_versions(spark, location, before=batch)
    return (
        spark.read.parquet(*(version.path for version in live_versions))
        if live_versions
        else None
    )
