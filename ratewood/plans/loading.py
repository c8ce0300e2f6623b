"""Ingestion queries for CSV deliveries, JSON messages, stored tables and their updates."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.analysis import quality
from ratewood.jobs import ingest, maintain
from ratewood.plans.dataset import Dataset
from ratewood.schema import POLICY_SCHEMA
from ratewood.sources import csv_files, inferred_tables, messages
from ratewood.sources.tables import TableExistsError, read_table, write_table
from ratewood.workspace import is_local_mode, new_scratch_path

JDBC_URL_KEY = "spark.ratewood.jdbc.url"
PREVIEW_ROWS = 10


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's column types, to detect deliveries that would load incorrectly."""
    lines = ingest.read_deliveries(spark, Dataset(spark, data_dir).deliveries)
    return csv_files.infer_column_types(lines)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that cannot be loaded, with a rejection reason for the sender."""
    lines = ingest.read_deliveries(spark, Dataset(spark, data_dir).deliveries)
    quarantine_path = new_scratch_path(spark, "rejected-lines")
    write_table(
        csv_files.get_rejected_lines(csv_files.parse_lines(lines)), quarantine_path
    )
    return read_table(spark, quarantine_path)


def ingest_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into a typed policy table, and read that table back."""
    table_path = new_scratch_path(spark, "policies")
    quarantine_path = new_scratch_path(spark, "rejected-lines")
    ingest.ingest_if_absent(
        spark, Dataset(spark, data_dir).deliveries, table_path, quarantine_path
    )
    return read_table(spark, table_path)


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each delivery with its own inferred schema, and read all values back."""
    store_path = new_scratch_path(spark, "deliveries")
    quarantine_path = new_scratch_path(spark, "rejected-lines")
    ingest.ingest_inferred(
        spark, Dataset(spark, data_dir).deliveries, store_path, quarantine_path
    )
    return inferred_tables.read_values(spark, store_path)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inserts and updates the deliveries would make, without modifying the table."""
    dataset = Dataset(spark, data_dir)
    parsed = csv_files.parse_lines(ingest.read_deliveries(spark, dataset.deliveries))
    return quality.detect_delivery_changes(
        csv_files.get_valid_records(parsed), dataset.policies()
    )


def records_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into typed records and quarantine the malformed messages."""
    source_path = Dataset(spark, data_dir).location("request_messages")
    parsed = ingest.read_messages(
        spark, source_path, new_scratch_path(spark, "unreadable-payloads")
    )
    return messages.get_typed_records(parsed)


def table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table, try to create it again, then replace it; summarise it after each attempt."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "policies")

    def attempt_write(
        attempt_number: int, df: DataFrame, *, replace: bool
    ) -> DataFrame:
        try:
            write_table(df, table_path, POLICY_SCHEMA, replace=replace)
            outcome = "replaced" if replace else "created"
        except TableExistsError:
            outcome = "refused"
        return read_table(spark, table_path).agg(
            F.lit(attempt_number).alias("attempt"),
            F.lit(outcome).alias("outcome"),
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT idpol) AS n_policies"),
            F.expr("coalesce(sum(claimnb), 0) AS claims"),
        )

    updates = dataset.updates()
    created_summary = attempt_write(1, dataset.policies(), replace=False)
    rejected_summary = attempt_write(2, updates, replace=False)
    return created_summary.union(rejected_summary).union(
        attempt_write(3, updates, replace=True)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policies to a JDBC table and read them back with the declared schema.

    The connection string comes from the Spark config key `JDBC_URL_KEY`. If it is unset, a local
    session falls back to an embedded Derby database, visible only to that session's process.
    """
    url = spark.conf.get(JDBC_URL_KEY, None) or _get_embedded_database_url(spark)
    table = f"{url}#policies_{uuid.uuid4().hex[:12]}"
    write_table(Dataset(spark, data_dir).policies(), table)
    return read_table(spark, table, POLICY_SCHEMA)


def _get_embedded_database_url(spark: SparkSession) -> str:
    db_path = new_scratch_path(spark, "database")
    if not is_local_mode(spark) or not db_path.startswith("file:"):
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    db_path = db_path.removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    return f"jdbc:derby:{db_path};create=true"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the policy table in load order."""
    return Dataset(spark, data_dir).policies().orderBy("row_no").limit(PREVIEW_ROWS)


def upsert_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates into a copy of the policy table, keeping the latest row per policy."""
    dataset = Dataset(spark, data_dir)
    merged = maintain.upsert_policies(
        spark,
        dataset.location("policies"),
        dataset.location("policy_updates"),
        new_scratch_path(spark, "current-policies"),
        new_scratch_path(spark, "unidentified-policies"),
    )
    return merged.drop("updated_at")
