"""Validation and upsert jobs for the policy table."""

from pyspark.sql import DataFrame, SparkSession

from ratewood.analysis.quality import find_invalid_rows, summarize_violations
from ratewood.jobs.ingest import read_policies
from ratewood.operators import history
from ratewood.schema import UPDATE_SCHEMA
from ratewood.sources.tables import read_table, table_exists, write_table


def validate_policies(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """Quarantine rows that violate a data quality rule and return violation counts per rule."""
    policies = read_policies(spark, table)
    write_table(find_invalid_rows(policies), quarantine, replace=True)
    return summarize_violations(read_table(spark, quarantine), policies.count())


def upsert_policies(
    spark: SparkSession,
    policies_table: str,
    updates_table: str,
    merged_table: str,
    quarantine: str,
) -> DataFrame:
    """Upsert updates into a table with one current row per policy, and return that table.

    The first merge initializes ``merged_table`` from ``policies_table``, and later merges update
    that copy. Each row stores its version, so late or duplicate updates never overwrite newer
    data. The previous table stays readable until the merge completes. Rows with a null policy ID
    are appended to ``quarantine``.
    """
    updates_df = read_table(spark, updates_table, UPDATE_SCHEMA)
    policies_df = read_policies(spark, policies_table)
    is_first_merge = not table_exists(spark, merged_table)
    incoming_df = history.union_versions(
        policies_df if is_first_merge else policies_df.limit(0), updates_df
    )
    append_missing_rows(history.filter_null_keys(incoming_df), quarantine)
    if is_first_merge:
        write_table(history.get_current_policies(policies_df, updates_df), merged_table)
    else:
        _merge_into(merged_table, updates_df)
    return read_table(spark, merged_table)


def _merge_into(location: str, updates: DataFrame) -> None:
    current_df = read_table(updates.sparkSession, location)
    effective_updates = history.get_effective_updates(current_df, updates)
    if not effective_updates.isEmpty():
        merged_df = history.upsert_rows(
            current_df, history.to_current_rows(effective_updates)
        )
        write_table(merged_df, location, replace=True)


def append_missing_rows(df: DataFrame, location: str) -> None:
    """Append the distinct rows that are not already in the table."""
    spark = df.sparkSession
    if table_exists(spark, location):
        existing_df = read_table(spark, location)
        if df.subtract(existing_df).isEmpty():
            return
        df = existing_df.unionByName(df)
    write_table(df.distinct(), location, replace=True)
