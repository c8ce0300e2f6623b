"""End-to-end portfolio refresh job: load, merge, validate and score."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratewood.jobs.ingest import load_deliveries, read_policies
from ratewood.jobs.maintain import append_missing_rows, validate_policies
from ratewood.jobs.score import ScoringResult, publish_scores
from ratewood.models.scoring import score
from ratewood.models.store import ModelStore
from ratewood.operators import history
from ratewood.operators.ordering import get_latest_per_key
from ratewood.operators.prepare import is_usable
from ratewood.schema import POLICY_COLUMNS, UPDATE_SCHEMA
from ratewood.sources.tables import read_table, table_exists, write_table
from ratewood.workspace import create_local_df, staging

# Nulls sort first, so updates take precedence over delivered records, and those over stored rows.
_ORDER_DDL = "updated_at timestamp_ntz, update_id long, file_name string, line_no long, stored_row_no long"
_SOURCE_EXPR = (
    "nvl2(update_id, 'update', nvl2(file_name, 'delivery', 'stored')) AS source"
)


class PortfolioRefreshResult(NamedTuple):
    """The scoring result and the number of merged policies that violate each validation rule."""

    scored: ScoringResult
    rules: DataFrame


def refresh_portfolio(
    spark: SparkSession,
    models: ModelStore,
    model_name: str,
    policies: str,
    output: str,
    deliveries: str | None = None,
    updates: str | None = None,
) -> PortfolioRefreshResult:
    """Upsert deliveries and updates into one current row per policy, then validate and score.

    Writes the merged ``policies`` table, the ``scored`` table, and the quarantine tables
    ``rejected_lines``, ``unidentified`` and ``invalid`` under ``output``. The first run starts from
    ``policies``; later runs start from the merged table, which stores each row's version columns.
    The job is therefore idempotent: it tolerates late, duplicate or partial input, and an
    interrupted run can simply be rerun.

    Every run rescores all policies. Scoring is a shuffle-free lookup, so this is cheaper than
    change detection and leaves no stale predictions from an earlier model.
    """
    model = models.load(model_name)
    merged_path = f"{output}/policies"
    ordering_df = create_local_df(spark, [], _ORDER_DDL)
    if table_exists(spark, merged_path):
        versions_df = read_table(spark, merged_path).drop("row_no", "source")
    else:
        stored_df = read_policies(spark, policies).withColumnRenamed(
            "row_no", "stored_row_no"
        )
        versions_df = history.union_versions(stored_df, ordering_df)
    if updates:
        versions_df = history.union_versions(
            versions_df, read_table(spark, updates, UPDATE_SCHEMA)
        )
    with staging(spark) as stage:
        if deliveries:
            delivered_df, rejected_df = load_deliveries(spark, deliveries, stage)
            append_missing_rows(rejected_df, f"{output}/rejected_lines")
            versions_df = history.union_versions(versions_df, delivered_df)
        versions_df = versions_df.select(*POLICY_COLUMNS, *ordering_df.columns)
        append_missing_rows(
            history.filter_null_keys(versions_df), f"{output}/unidentified"
        )
        latest_df = get_latest_per_key(
            history.filter_non_null_keys(versions_df), "idpol", ordering_df.columns
        )
        write_table(
            latest_df.selectExpr("idpol AS row_no", "*", _SOURCE_EXPR),
            merged_path,
            replace=True,
        )

    violation_counts_df = validate_policies(spark, merged_path, f"{output}/invalid")
    usable_col = is_usable().eqNullSafe(True).alias("is_usable")
    columns = (
        "idpol",
        "source",
        "claimnb",
        "exposure",
        usable_col,
        "status",
        "prediction",
    )
    scored_df = score(read_table(spark, merged_path), model).select(*columns)
    return PortfolioRefreshResult(
        publish_scores(scored_df, f"{output}/scored"), violation_counts_df
    )
