"""Ingestion jobs that load CSV deliveries and messages and quarantine invalid input."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewood.operators.ordering import with_row_index
from ratewood.operators.prepare import conform_to_schema
from ratewood.schema import (
    CSV_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    POLICY_SCHEMA,
    STORED_POLICY_SCHEMA,
)
from ratewood.sources import csv_files, inferred_tables, messages
from ratewood.sources.tables import read_table, table_exists, write_table
from ratewood.workspace import Stage, repartition_if_needed, stage, staging

log = logging.getLogger(__name__)

_LINE_TABLE_PREFIX = "lines:"


def read_policies(spark: SparkSession, table: str) -> DataFrame:
    """Read ``row_no`` and the policy columns from a table written by any job or external tool.

    If ``row_no`` is missing, it is derived from the unique policy ID for merged tables, from the
    file name and line number for streamed deliveries, and from the row contents otherwise.
    """
    stored_df = read_table(spark, table)
    column_names = set(map(str.lower, stored_df.columns))
    if "row_no" in column_names:
        return conform_to_schema(stored_df, STORED_POLICY_SCHEMA)
    if {"origin", "update_id"} <= column_names:
        return conform_to_schema(stored_df, POLICY_SCHEMA).selectExpr(
            "idpol AS row_no", "*"
        )
    lineage_fields = [
        CSV_LINE_SCHEMA[name]
        for name in ("file_name", "line_no")
        if name in column_names
    ]
    df = conform_to_schema(stored_df, StructType([*lineage_fields, *POLICY_SCHEMA]))
    return conform_to_schema(
        with_row_index(df, df.columns, "row_no"), STORED_POLICY_SCHEMA
    )


def read_deliveries(
    spark: SparkSession, source: str, stage_fn: Stage = stage
) -> DataFrame:
    """Read raw lines from a CSV file or folder, or from a table given as ``lines:<location>``."""
    if source.startswith(_LINE_TABLE_PREFIX):
        return read_table(
            spark, source.removeprefix(_LINE_TABLE_PREFIX), CSV_LINE_SCHEMA
        )
    return csv_files.read_lines(spark, source, stage_fn)


def load_deliveries(
    spark: SparkSession, source: str, stage_fn: Stage
) -> tuple[DataFrame, DataFrame]:
    """Parse deliveries into one staged table and return the valid records and rejected input."""
    if source.startswith(_LINE_TABLE_PREFIX):
        parsed_df = csv_files.load_lines(read_deliveries(spark, source), stage_fn)
    else:
        parsed_df = csv_files.load_files(spark, source, stage_fn)
    rejected_df = csv_files.get_rejected_lines(parsed_df).union(
        _list_skipped_files(spark, source)
    )
    return parsed_df.filter("reason IS NULL"), rejected_df


def _list_skipped_files(spark: SparkSession, source: str) -> DataFrame:
    return csv_files.list_skipped_files(
        spark, None if source.startswith(_LINE_TABLE_PREFIX) else source
    )


def ingest_if_absent(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> bool:
    """Load deliveries into the policy table unless it exists. Return whether they were loaded.

    Rows are numbered by file name and line. Rejected lines go to ``quarantine`` with their reason.
    The table is published last, so an interrupted load leaves no table and can be rerun.
    """
    if table_exists(spark, table):
        log.info("the policy table exists and is left as it is")
        return False
    with staging(spark) as stage_fn:
        valid_df, rejected_df = load_deliveries(spark, source, stage_fn)
        write_table(rejected_df, quarantine, replace=True)
        write_table(
            csv_files.number_records(valid_df, "row_no"), table, STORED_POLICY_SCHEMA
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "loaded %d lines and quarantined %d",
                valid_df.count(),
                rejected_df.count(),
            )
    return True


def ingest_inferred(
    spark: SparkSession, source: str, store: str, quarantine: str
) -> bool:
    """Load each delivery with its own inferred schema, unless the store already exists.

    Return whether the deliveries were loaded. Read them with `ratewood.sources.inferred_tables`.
    """
    if inferred_tables.store_exists(spark, store):
        log.info("the store exists and is left as it is")
        return False
    with staging(spark) as stage_fn:
        lines_df = read_deliveries(spark, source, stage_fn)
        inferred_tables.write_store(
            lines_df, store, quarantine, _list_skipped_files(spark, source)
        )
    return True


def read_messages(
    spark: SparkSession, source: str, quarantine: str, stage_fn: Stage = stage
) -> DataFrame:
    """Parse and stage a message table, quarantining malformed payloads with their IDs."""
    raw_df = repartition_if_needed(
        read_table(spark, source, MESSAGE_SCHEMA), "message_id"
    )
    parsed_df = stage_fn(messages.parse_messages(raw_df))
    write_table(messages.get_unreadable_payloads(parsed_df), quarantine, replace=True)
    return parsed_df
