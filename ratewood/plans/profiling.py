"""Profile the stored policies: data quality, distributions and claim frequency."""

from pyspark.sql import DataFrame, SparkSession

from ratewood.analysis import portfolio, quality
from ratewood.jobs import maintain
from ratewood.plans.dataset import Dataset
from ratewood.schema import NUMERIC_FEATURES, POLICY_COLUMNS
from ratewood.workspace import new_scratch_path


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key or range rule, and quarantine them."""
    policies_location = Dataset(spark, data_dir).location("policies")
    return maintain.validate_policies(
        spark, policies_location, new_scratch_path(spark, "offending-policies")
    )


def repeated_policy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy IDs stored more than once, as exact duplicates or conflicting versions."""
    return quality.find_duplicate_keys(Dataset(spark, data_dir).policies())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, distinct counts and summary statistics for each policy column."""
    return quality.profile_columns(
        Dataset(spark, data_dir).policies().select(*POLICY_COLUMNS)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of exposure and the numeric features as candidate band boundaries."""
    policies_df = Dataset(spark, data_dir).policies()
    return quality.estimate_percentiles(policies_df, ["exposure", *NUMERIC_FEATURES])


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct policy and risk profile counts per region, to size downstream jobs."""
    return quality.estimate_distinct_profiles(Dataset(spark, data_dir).policies())


def rating_cell_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed claim frequency of each rating cell."""
    return portfolio.compute_cell_rates(Dataset(spark, data_dir).policies())


def credibility_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink cell frequencies towards the portfolio mean to stabilise low-exposure cells."""
    return portfolio.compute_credibility_rates(Dataset(spark, data_dir).policies())


def one_way_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each level's observed claim frequency relative to the portfolio frequency."""
    return portfolio.compute_one_way_frequency(Dataset(spark, data_dir).policies())


def numeric_band_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim frequency by decile of the numeric features, which the default model ignores."""
    return portfolio.compute_frequency_by_band(Dataset(spark, data_dir).policies())


def split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain from using each level as the root split of a tree."""
    return portfolio.compute_split_gains(Dataset(spark, data_dir).policies())


def frequency_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio frequency as of each month, applying late claims and corrections."""
    dataset = Dataset(spark, data_dir)
    return portfolio.compute_frequency_by_month(dataset.policies(), dataset.updates())
