"""Incrementally maintain the current policy table and per-cell claim frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewood.jobs.ingest import read_policies
from ratewood.operators import history
from ratewood.operators.cells import sum_columns
from ratewood.operators.ordering import get_latest_per_key
from ratewood.operators.prepare import filter_usable_rows
from ratewood.schema import CATEGORICAL_FEATURES, UPDATE_SCHEMA
from ratewood.sources import publishing
from ratewood.sources.publishing import Batch
from ratewood.sources.tables import read_before_batch, write_batch
from ratewood.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_initial_batch,
    start_on_table,
)
from ratewood.workspace import checkpoint

BATCHES_PER_SNAPSHOT = 100

_VOLUME_COLUMNS = ("n_policies", "claims", "exposure")


def track_cell_rates(
    spark: SparkSession,
    policies: str,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a stream of updates into the stored policies, without dropping late data.

    Under ``output``, ``cell_rates`` holds the volume and frequency of each cell and ``quarantine``
    holds updates with a null policy ID. Use `read_current_policies` to read the policies.

    Each micro-batch writes only the effective updates and applies their volume deltas to the cell
    totals. A full policy snapshot is written every `BATCHES_PER_SNAPSHOT` batches.
    """
    initial_batch = get_initial_batch(spark, output)
    if not any(
        publishing.list_stream_versions(
            spark, f"{output}/cell_rates", initial_batch.stream
        )
    ):
        initial_df = history.deduplicate_policies(read_policies(spark, policies))
        write_batch(initial_df, f"{output}/versions", initial_batch, is_full=True)
        _write_totals(
            _compute_volume_deltas(read_current_policies(spark, output), +1),
            output,
            initial_batch,
        )

    def apply_updates(updates_df: DataFrame, batch: Batch) -> None:
        session = updates_df.sparkSession
        current_df = read_current_policies(session, output, before=batch)
        effective_df = history.get_effective_updates(current_df, updates_df)
        write_batch(history.filter_null_keys(updates_df), f"{output}/quarantine", batch)
        is_snapshot = batch.number % BATCHES_PER_SNAPSHOT == 0
        changes_df = history.to_current_rows(effective_df)
        versions_df = (
            history.upsert_rows(current_df, changes_df) if is_snapshot else changes_df
        )
        write_batch(versions_df, f"{output}/versions", batch, is_full=is_snapshot)
        deltas_df = _compute_volume_deltas(changes_df, +1).union(
            _compute_volume_deltas(effective_df.select("old.*"), -1)
        )
        previous_totals_df = read_before_batch(session, f"{output}/cell_totals", batch)
        _write_totals(previous_totals_df.unionByName(deltas_df), output, batch)

    return start_on_table(spark, source, UPDATE_SCHEMA, apply_updates, output, pace)


def read_current_policies(
    spark: SparkSession, output: str, before: Batch | None = None
) -> DataFrame:
    """Return one row per policy by merging subsequent changes into the latest snapshot."""
    snapshot, *change_versions = publishing.get_live_versions(
        spark, f"{output}/versions", before
    )
    snapshot_df = spark.read.parquet(snapshot.path)
    if not change_versions:
        return snapshot_df
    changes_df = spark.read.schema(snapshot_df.schema).parquet(
        *(version.path for version in change_versions)
    )
    latest_df = checkpoint(
        get_latest_per_key(changes_df, "idpol", history.UPDATE_ORDER)
    )
    return history.upsert_rows(snapshot_df, latest_df)


def _compute_volume_deltas(policies: DataFrame, sign: int) -> DataFrame:
    """Return each usable policy's signed contribution to its cell totals.

    Exposures are bucketed by magnitude and summed separately. Otherwise, adding and then retracting
    an outlier such as a mistyped 1e20 would destroy the floating-point precision of the cell total.
    """
    return filter_usable_rows(policies).selectExpr(
        *CATEGORICAL_FEATURES,
        "int(rint(log10(exposure) / 4)) AS magnitude",
        f"{sign}L AS n_policies",
        f"{sign} * claimnb AS claims",
        f"{sign} * exposure AS exposure",
    )


def _write_totals(volumes_df: DataFrame, output: str, batch: Batch) -> None:
    totals_df = volumes_df.groupBy(*CATEGORICAL_FEATURES, "magnitude").agg(
        *sum_columns(*_VOLUME_COLUMNS)
    )
    write_batch(
        totals_df.filter("n_policies > 0"), f"{output}/cell_totals", batch, is_full=True
    )
    next_batch = Batch(batch.stream, batch.number + 1)
    committed_df = read_before_batch(
        volumes_df.sparkSession, f"{output}/cell_totals", next_batch
    )
    rates_df = committed_df.groupBy(*CATEGORICAL_FEATURES).agg(
        *sum_columns(*_VOLUME_COLUMNS)
    )
    rates_df = rates_df.withColumn("frequency", F.expr("claims / exposure"))
    write_batch(rates_df, f"{output}/cell_rates", batch, is_full=True)
