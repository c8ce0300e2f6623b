"""Streaming ingestion of CSV deliveries from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewood.sources import csv_files
from ratewood.sources.publishing import Batch
from ratewood.sources.tables import table_exists, write_batch, write_table
from ratewood.streaming.runner import AVAILABLE_NOW, Pace, start
from ratewood.workspace import cached


def ingest_deliveries(
    spark: SparkSession, landing_dir: str, output: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest each file in ``landing_dir`` exactly once. Files must be placed there atomically.

    Appends to three tables under ``output``: ``policies`` (valid records with their file name and
    line number), ``quarantine`` (rejected lines) and ``ledger`` (one row per file). Any files that
    Spark cannot read because of their names are listed in ``skipped``.
    """

    def write_skipped_files() -> None:
        skipped_df = csv_files.list_skipped_files(spark, landing_dir)
        location = f"{output}/skipped"
        if not skipped_df.isEmpty() or table_exists(spark, location):
            write_table(skipped_df, location, replace=True)

    def ingest_batch(blocks_df: DataFrame, batch: Batch) -> None:
        with (
            cached(csv_files.with_line_positions(blocks_df)) as lines_df,
            cached(
                csv_files.parse_lines(csv_files.number_lines(lines_df))
            ) as parsed_df,
        ):
            write_batch(
                csv_files.get_rejected_lines(parsed_df), f"{output}/quarantine", batch
            )
            write_batch(
                csv_files.get_valid_records(parsed_df), f"{output}/policies", batch
            )
            write_batch(
                _build_ingestion_log(lines_df, parsed_df), f"{output}/ledger", batch
            )
        write_skipped_files()

    write_skipped_files()
    return start(
        csv_files.scan_blocks(spark, pace.reader(spark), landing_dir),
        ingest_batch,
        output,
        pace,
    )


def _build_ingestion_log(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Aggregate ingestion metrics per file, including header-only files."""
    file_names_df = lines_df.select("file_name").distinct()
    is_loaded = "line_no IS NOT NULL AND reason IS NULL"
    return (
        parsed_df.unionByName(file_names_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr(f"count_if({is_loaded}) AS n_loaded"),
            F.expr("count(reason) AS n_rejected"),
            F.expr(f"coalesce(sum(claimnb) FILTER (WHERE {is_loaded}), 0) AS claims"),
            F.expr(
                f"coalesce(sum(exposure) FILTER (WHERE {is_loaded}), 0) AS exposure"
            ),
        )
    )
