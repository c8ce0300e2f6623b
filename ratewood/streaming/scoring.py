"""Streaming model scoring and daily monitoring metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewood.models.rate_model import RateModel
from ratewood.models.scoring import model_name_as_of, score, score_by_model
from ratewood.models.store import ModelStore
from ratewood.operators.cells import sum_columns
from ratewood.operators.requests import first_deliveries, request_time
from ratewood.schema import REQUEST_SCHEMA
from ratewood.sources.publishing import Batch
from ratewood.sources.tables import read_before_batch, write_batch
from ratewood.streaming.runner import AVAILABLE_NOW, BatchHandler, Pace, start_on_table
from ratewood.workspace import cached

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_DAILY_SUM_COLUMNS = ("n_requests", "n_failed", "n_late", "prediction_sum")


def serve_model(
    spark: SparkSession,
    models: ModelStore,
    model_name: str,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score every incoming request, including duplicates, and append the responses to ``output``.

    The model is loaded once, and the call fails if it does not exist. Requests that cannot be
    scored get an error status and never fail the stream.
    """
    model = models.load(model_name).pinned()

    def score_batch(requests_df: DataFrame, batch: Batch) -> None:
        responses_df = score(requests_df, model).select(
            "request_id", "status", "prediction"
        )
        write_batch(responses_df, output, batch)

    return start_on_table(spark, source, REQUEST_SCHEMA, score_batch, output, pace)


class _ModelCache:
    """Loads models lazily and reloads them only when their save time changes."""

    def __init__(self, models: ModelStore) -> None:
        self._models = models
        self._loaded: dict[str, tuple[datetime, RateModel]] = {}

    def needed_for(
        self, requests_df: DataFrame, model_col: str, saved_times: dict[str, datetime]
    ) -> dict[str, RateModel]:
        """Return the saved models referenced in ``model_col``, keyed by name."""
        names_df = (
            requests_df.filter(F.col(model_col).isin(*saved_times))
            .select(model_col)
            .distinct()
        )
        return {
            name: self._as_of(name, saved_times[name])
            for (name,) in sorted(names_df.collect())
        }

    def _as_of(self, name: str, saved_at: datetime) -> RateModel:
        if name not in self._loaded or self._loaded[name][0] != saved_at:
            self._loaded[name] = saved_at, self._models.load(name).pinned()
        return self._loaded[name][1]


def _start_deduplicated_stream(
    spark: SparkSession, source: str, handler: BatchHandler, output: str, pace: Pace
) -> StreamingQuery:
    def process_cached_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Materializing the batch commits its state, which must also happen for replayed batches.
        with cached(batch_df) as requests_df:
            handler(requests_df, batch)

    return start_on_table(
        spark,
        source,
        REQUEST_SCHEMA,
        process_cached_batch,
        output,
        pace,
        prepare=first_deliveries,
    )


def serve_latest_model(
    spark: SparkSession,
    models: ModelStore,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate requests and score each with the latest model saved as of its request time.

    The model store is polled on every micro-batch, so new models are picked up without a restart.
    """
    model_cache = _ModelCache(models)

    def score_batch(requests_df: DataFrame, batch: Batch) -> None:
        saved_times = models.saved_times()
        routed_df = requests_df.withColumn(
            "model_used", model_name_as_of(saved_times, request_time())
        )
        required_models = model_cache.needed_for(routed_df, "model_used", saved_times)
        scored_df = score_by_model(routed_df, required_models, "model_used")
        responses_df = scored_df.select(
            "request_id", "model_used", "status", "prediction"
        )
        write_batch(responses_df, output, batch)

    return _start_deduplicated_stream(spark, source, score_batch, output, pace)


def monitor_scoring(
    spark: SparkSession,
    models: ModelStore,
    source: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain request, failure and late-arrival counts and the mean prediction per day and model.

    Each request is counted once under its request date, regardless of how late it arrives.
    """
    model_cache = _ModelCache(models)

    def update_daily_metrics(requests_df: DataFrame, batch: Batch) -> None:
        required_models = model_cache.needed_for(
            requests_df, "model_name", models.saved_times()
        )
        metrics_df = score_by_model(requests_df, required_models).select(
            request_time().cast("date").alias("request_day"),
            "model_name",
            F.expr("1L AS n_requests"),
            F.expr("bigint(status != 'ok') AS n_failed"),
            F.expr(
                f"bigint(received_at > requested_at + {LATENESS_THRESHOLD}) AS n_late"
            ),
            F.expr("prediction AS prediction_sum"),
        )
        if (
            previous_df := read_before_batch(requests_df.sparkSession, output, batch)
        ) is not None:
            metrics_df = metrics_df.unionByName(previous_df.drop("mean_prediction"))
        daily_df = metrics_df.groupBy("request_day", "model_name").agg(
            *sum_columns(*_DAILY_SUM_COLUMNS)
        )
        mean_prediction = F.expr("try_divide(prediction_sum, n_requests - n_failed)")
        write_batch(
            daily_df.withColumn("mean_prediction", mean_prediction),
            output,
            batch,
            is_full=True,
        )

    return _start_deduplicated_stream(spark, source, update_daily_metrics, output, pace)
