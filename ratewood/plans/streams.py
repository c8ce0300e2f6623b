"""Run each streaming job until it has processed all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from ratewood.plans.dataset import PRODUCTION_MODEL, Dataset
from ratewood.sources.tables import read_table
from ratewood.streaming.cell_rates import track_cell_rates
from ratewood.streaming.scoring import monitor_scoring, serve_latest_model, serve_model
from ratewood.workspace import new_scratch_path


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the request stream with the production model."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    source = dataset.location("scoring_requests")
    serve_model(
        spark, dataset.models, PRODUCTION_MODEL, source, output_path
    ).awaitTermination()
    return read_table(spark, output_path)


def stream_score_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request once, using the latest model saved as of the request time."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    source = dataset.location("scoring_requests")
    serve_latest_model(spark, dataset.models, source, output_path).awaitTermination()
    return read_table(spark, output_path)


def stream_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, failures, late requests and mean prediction per requested model."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "daily-figures")
    source = dataset.location("scoring_requests")
    monitor_scoring(spark, dataset.models, source, output_path).awaitTermination()
    return read_table(spark, output_path).drop("prediction_sum")


def stream_cell_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating cell's claim frequency after applying the policy update stream."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "portfolio")
    policies = dataset.location("policies")
    source = dataset.location("policy_updates")
    track_cell_rates(spark, policies, source, output_path).awaitTermination()
    return read_table(spark, f"{output_path}/cell_rates")
