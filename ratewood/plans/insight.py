"""Queries that explain the production model and monitor scoring requests for drift."""

from pyspark.sql import DataFrame, SparkSession

from ratewood.analysis import explanation, monitoring
from ratewood.operators.requests import deduplicate_requests
from ratewood.plans.dataset import Dataset


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's prediction into the portfolio base rate and Shapley values."""
    dataset = Dataset(spark, data_dir)
    forest = dataset.model_in_service()
    requests = deduplicate_requests(dataset.requests())
    shapley_df = explanation.compute_shapley_values(
        requests, dataset.policies(), forest
    )
    return shapley_df.drop(*forest.encoder.features)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prediction with the whole portfolio set to each feature level in turn."""
    dataset = Dataset(spark, data_dir)
    return explanation.compute_partial_dependence(
        dataset.policies(), dataset.model_in_service()
    )


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each pair of features interacts, beyond their additive main effects."""
    dataset = Dataset(spark, data_dir)
    return explanation.compute_interaction_strength(
        dataset.policies(), dataset.model_in_service()
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in weighted R-squared when each feature is permuted."""
    dataset = Dataset(spark, data_dir)
    return explanation.compute_permutation_importance(
        dataset.policies(), dataset.model_in_service()
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feature levels in requests that each saved model has not seen and cannot score."""
    dataset = Dataset(spark, data_dir)
    encoders = {
        name: forest.encoder for name, forest in dataset.models.load_all().items()
    }
    return monitoring.find_unseen_levels(dataset.requests(), encoders)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift between the requests and the stored portfolio."""
    dataset = Dataset(spark, data_dir)
    return monitoring.compute_request_drift(dataset.requests(), dataset.policies())
