"""Queries that evaluate the saved models on the stored policies."""

from pyspark.sql import DataFrame, SparkSession

from ratewood.analysis import evaluation, uncertainty
from ratewood.plans.dataset import PREVIOUS_MODEL, Dataset


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted R-squared, the tuning metric, per saved model on each of five folds."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_r2_by_fold(dataset.policies(), dataset.models.load_all())


def weighted_r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure-weighted R-squared of each saved model."""
    dataset = Dataset(spark, data_dir)
    return evaluation.weighted_r2(dataset.policies(), dataset.models.load_all())


def r2_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each model's weighted R-squared standard error, to tell differences from noise."""
    dataset = Dataset(spark, data_dir)
    return uncertainty.bootstrap_r2_standard_error(
        dataset.policies(), dataset.models.load_all()
    )


def poisson_deviance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved model's Poisson deviance with a constant-rate baseline."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_deviance(dataset.policies(), dataset.models.load_all())


def gini_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's Gini index, which measures how well it ranks risks."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_gini(dataset.policies(), dataset.models.load_all())


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forest at reduced tree counts and depths, to find the cheapest adequate size."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_r2_by_forest_size(
        dataset.policies(), dataset.models.load_all()
    )


def actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted claims per level, to find what the production model misprices."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_actual_vs_expected(
        dataset.policies(), dataset.model_in_service()
    )


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production model's calibration and lift in ten bands of equal exposure."""
    dataset = Dataset(spark, data_dir)
    return evaluation.build_lift_table(dataset.policies(), dataset.model_in_service())


def claim_count_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual claim count distribution with the production model's Poisson estimate."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compare_claim_counts_to_poisson(
        dataset.policies(), dataset.model_in_service()
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous and production models' predictions with each other and actual claims."""
    dataset = Dataset(spark, data_dir)
    old_model = dataset.models.load(PREVIOUS_MODEL)
    new_model = dataset.model_in_service()
    return evaluation.compare_versions(dataset.policies(), old_model, new_model)
