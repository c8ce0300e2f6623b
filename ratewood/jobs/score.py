"""Batch inference jobs. Their only dependency on training is the saved model."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewood.functions.values import quoted
from ratewood.jobs.ingest import read_messages, read_policies
from ratewood.models.rate_model import RateModel
from ratewood.models.scoring import (
    expected_claims,
    get_used_features,
    score,
    score_by_model,
    score_messages,
)
from ratewood.models.store import ModelStore
from ratewood.operators import history
from ratewood.operators.prepare import conform_to_schema
from ratewood.schema import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    POLICY_SCHEMA,
    REQUEST_SCHEMA,
    UPDATE_SCHEMA,
)
from ratewood.sources.tables import read_table, table_exists, write_table
from ratewood.workspace import checkpoint, staging

log = logging.getLogger(__name__)


class ScoringResult(NamedTuple):
    """The written output table with its total and unscored row counts."""

    rows: DataFrame
    n_rows: int
    n_unscored: int


def publish_scores(scored_df: DataFrame, output: str) -> ScoringResult:
    """Overwrite the output so that reruns never duplicate rows, then count the written rows."""
    write_table(scored_df, output, replace=True)
    written_df = read_table(scored_df.sparkSession, output)
    status_counts = dict(written_df.groupBy("status").count().collect())
    log.info("scored rows by status: %s", status_counts)
    n_rows = sum(status_counts.values())
    return ScoringResult(written_df, n_rows, n_rows - status_counts.get("ok", 0))


def score_table(
    spark: SparkSession,
    model_store: ModelStore,
    model_name: str,
    table: str,
    output: str,
    passthrough_cols: tuple[str, ...] = ("*",),
) -> ScoringResult:
    """Score every row and write ``passthrough_cols`` with ``status`` and ``prediction``.

    A missing model or feature column fails the job before anything is written. Input columns
    already named ``status`` or ``prediction`` are kept with the prefix ``input_``.
    """
    model = model_store.load(model_name)
    df = read_table(spark, table)
    selected_cols = df.select(*passthrough_cols).columns
    renames = {}
    for name in df.columns:
        if name.lower() in ("status", "prediction"):
            renames[name] = f"input_{name}"
            while renames[name].lower() in map(str.lower, df.columns):
                renames[name] = f"input_{renames[name]}"
    output_cols = (
        *(quoted(renames.get(name, name)) for name in selected_cols),
        "status",
        "prediction",
    )
    return publish_scores(
        score(df.withColumnsRenamed(renames), model).select(*output_cols), output
    )


def score_requests(
    spark: SparkSession,
    model_store: ModelStore,
    table: str,
    output: str,
    model_name: str | None = None,
) -> ScoringResult:
    """Score each distinct request with the model it specifies, or with ``model_name`` if given."""
    models = (
        model_store.load_all()
        if model_name is None
        else {model_name: model_store.load(model_name)}
    )
    requests = read_table(spark, table)
    if model_name is not None:
        requests = requests.withColumn("model_name", F.lit(model_name))
    if "exposure" not in map(str.lower, requests.columns):
        requests = requests.withColumn("exposure", F.lit(None).cast("double"))
    fields_by_name = {field.name: field for field in (*REQUEST_SCHEMA, *POLICY_SCHEMA)}
    required_cols = (
        "request_id",
        "model_name",
        "exposure",
        *get_used_features(models.values()),
    )
    # Redelivered requests are exact duplicates, so prune columns before the deduplication shuffle.
    requests = conform_to_schema(
        requests, StructType([fields_by_name[name] for name in required_cols])
    ).distinct()
    scored_df = score_by_model(requests, models).withColumn(
        "expected_claims", expected_claims()
    )
    output_cols = (
        "request_id",
        "model_name",
        "status",
        "prediction",
        "expected_claims",
    )
    return publish_scores(scored_df.select(*output_cols), output)


def score_message_table(
    spark: SparkSession,
    model_store: ModelStore,
    model_name: str,
    table: str,
    output: str,
    quarantine: str,
) -> ScoringResult:
    """Score every record in a table of JSON messages and quarantine malformed payloads."""
    model = model_store.load(model_name)
    with staging(spark) as stage_fn:
        parsed_df = read_messages(spark, table, quarantine, stage_fn)
        return publish_scores(score_messages(parsed_df, model), output)


def rescore_updated(
    spark: SparkSession,
    model: RateModel,
    policies_table: str,
    updates_table: str,
    scored_table: str,
) -> DataFrame:
    """Incrementally update a scored table with one row per policy, scoring only changed rows.

    The table is created from ``policies_table`` if it does not exist. Each row stores its version,
    so updates may arrive late, duplicated or in any batches. Each row also stores its model ID,
    and all rows are rescored when the model changes, even if its name is the same.

    Returns:
        The policies that are ``new`` or have ``moved`` to another cell, with their old and new
        predictions.
    """
    model, features = model.pinned(), model.encoder.features
    input_cols = "idpol", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
    versioned_cols = *input_cols, *history.UPDATE_ORDER

    def write_scored(df: DataFrame) -> None:
        write_table(
            df.withColumn("model_id", F.lit(model.identity)), scored_table, replace=True
        )

    if not table_exists(spark, scored_table):
        policies_df = history.deduplicate_policies(
            read_policies(spark, policies_table).select("row_no", *input_cols)
        )
        write_scored(model.predict(policies_df.select(*versioned_cols), "null"))
    elif any(
        row.model_id != model.identity
        for row in read_table(spark, scored_table).take(1)
    ):
        write_scored(
            model.predict(
                read_table(spark, scored_table).select(*versioned_cols), "null"
            )
        )
    scored_df = read_table(spark, scored_table).drop("model_id")
    updates_df = read_table(spark, updates_table, UPDATE_SCHEMA).select(*versioned_cols)
    effective_updates = history.get_effective_updates(scored_df, updates_df)
    has_changed = F.isnull("old") | (
        history.changed_column_names(features, "old") != ""
    )
    rescored_df = checkpoint(
        model.predict(effective_updates.filter(has_changed), "null")
    )
    if not effective_updates.isEmpty():
        unchanged_df = effective_updates.filter(~has_changed).withColumn(
            "prediction", F.col("old.prediction")
        )
        upserts_df = rescored_df.unionByName(unchanged_df).drop("old")
        write_scored(history.upsert_rows(scored_df, upserts_df))
    return rescored_df.selectExpr(
        "idpol",
        "if(old IS NULL, 'new', 'moved') AS reason",
        "old.prediction AS old_prediction",
        "prediction AS new_prediction",
    )
