"""Batch scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession

from ratewood.analysis import explanation
from ratewood.jobs import score, upkeep
from ratewood.models.scoring import score_allowing_unseen
from ratewood.operators.requests import deduplicate_requests
from ratewood.plans.dataset import PRODUCTION_MODEL, PREVIOUS_MODEL, Dataset
from ratewood.workspace import new_scratch_path


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inference job: write each policy's predicted claims per year and read the result."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "scored-policies")
    source = dataset.location("policies")
    key_columns = ("row_no", "idpol")
    return score.score_table(
        spark, dataset.models, PRODUCTION_MODEL, source, output_path, key_columns
    ).rows


def score_by_named_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved model named in the request."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "scored-requests")
    return score.score_requests(
        spark, dataset.models, dataset.location("scoring_requests"), output_path
    ).rows


def score_unseen_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, one-hot encoding unseen levels as all zeros."""
    dataset = Dataset(spark, data_dir)
    scored_df = score_allowing_unseen(
        deduplicate_requests(dataset.requests()), dataset.model_in_service()
    )
    return scored_df.select("request_id", "n_unseen", "prediction")


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record in each JSON message, keyed by its position in the message."""
    dataset = Dataset(spark, data_dir)
    result = score.score_message_table(
        spark,
        dataset.models,
        PRODUCTION_MODEL,
        dataset.location("request_messages"),
        new_scratch_path(spark, "scored-records"),
        new_scratch_path(spark, "unreadable-payloads"),
    )
    return result.rows


def rescore_updated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a scored table and return the policies that are new or changed rating cell."""
    dataset = Dataset(spark, data_dir)
    return score.rescore_updated(
        spark,
        dataset.model_in_service(),
        dataset.location("policies"),
        dataset.location("policy_updates"),
        new_scratch_path(spark, "scored-policies"),
    )


def refresh_scored_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored policies with the previous model, then run the portfolio refresh job.

    The refresh merges all deliveries and updates and switches to the production model.
    """
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "portfolio")
    policies = dataset.location("policies")
    updates = dataset.location("policy_updates")
    upkeep.refresh_portfolio(
        spark, dataset.models, PREVIOUS_MODEL, policies, output_path
    )
    result = upkeep.refresh_portfolio(
        spark,
        dataset.models,
        PRODUCTION_MODEL,
        policies,
        output_path,
        dataset.deliveries,
        updates,
    )
    return result.scored.rows


def prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of per-tree predictions for each request, to flag uncertain ones."""
    dataset = Dataset(spark, data_dir)
    forest = dataset.model_in_service()
    spread_df = explanation.compute_prediction_spread(
        deduplicate_requests(dataset.requests()), forest
    )
    return spread_df.drop(*forest.encoder.features)


def top_risk_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 policies by expected claims in each region."""
    dataset = Dataset(spark, data_dir)
    top_risks_df = explanation.rank_top_risks(
        dataset.policies(), dataset.model_in_service()
    )
    return top_risks_df.select(
        "region", "risk_rank", "row_no", "idpol", "expected_claims"
    )
