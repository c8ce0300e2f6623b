"""Bootstrap standard errors of model scores, to separate real differences from sampling noise."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.models.bootstrap import BootstrapSampler, to_samples
from ratewood.models.forest import Forest
from ratewood.models.scoring import get_used_features, predict_as_array
from ratewood.operators.cells import sum_columns
from ratewood.operators.prepare import filter_usable_rows
from ratewood.schema import DEFAULT_SEED, MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint, get_compute_partition_count

N_RESAMPLES = 400

_RESAMPLE_TOTALS = ("n_rows", "exposure", "distances", "squares", "error")
_RESAMPLE_COLUMNS = (
    "resample",
    "model_name",
    "min_label",
    "max_label",
    *_RESAMPLE_TOTALS,
)
_RESAMPLE_DDL = ", ".join(
    [
        "resample long",
        "model_name string",
        *(f"{name} double" for name in _RESAMPLE_COLUMNS[2:]),
    ]
)

# A spread below this fraction of the sum of squares is rounding error from a constant label.
_ROUNDING_TOLERANCE = 1e-12


def bootstrap_r2_standard_error(
    df: DataFrame,
    forests: Mapping[str, Forest],
    spec: RateSpec = MOTOR_SPEC,
    n_resamples: int = N_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each model's weighted R-squared and its standard deviation over bootstrap resamples.

    All resamples are drawn in a single pass and shared by all models. Resamples with a constant
    label are skipped, and a model whose rows all have the same label is omitted.
    """
    samples = to_samples(
        filter_usable_rows(df, spec), get_used_features(forests.values()), spec, seed
    )
    repartitioned = samples.repartition(
        get_compute_partition_count(df.sparkSession), "draw_key"
    )
    scored = predict_as_array(repartitioned, forests)
    scored = checkpoint(
        scored.select("draw_key", "copies", "claims", "exposure", "predictions")
    )
    # Centre labels on each model's mean label to avoid catastrophic cancellation.
    filter_clauses = (
        f"FILTER (WHERE predictions[{i}] IS NOT NULL)" for i in range(len(forests))
    )
    means = (
        f"sum(copies * claims) {clause} / sum(copies * exposure) {clause}"
        for clause in filter_clauses
    )
    _, *centres = scored.selectExpr("count(*)", *means).first()
    aggregate_partition = partial(
        _compute_resample_totals, list(forests), np.array(centres, float), n_resamples
    )
    totals = scored.mapInArrow(aggregate_partition, _RESAMPLE_DDL)
    return (
        totals.groupBy("model_name", "resample")
        .agg(
            *sum_columns(*_RESAMPLE_TOTALS),
            F.expr("min(min_label) < max(max_label) AS varies"),
        )
        .withColumn(
            "spread", F.expr("squares - distances * distances / nullif(exposure, 0)")
        )
        .filter(f"if(resample = 0, varies, spread > {_ROUNDING_TOLERANCE} * squares)")
        .withColumn("r2", F.expr("1 - try_divide(error, spread)"))
        .groupBy("model_name")
        .agg(
            F.expr("bigint(max(n_rows) FILTER (WHERE resample = 0)) AS n_rows"),
            F.expr("max(r2) FILTER (WHERE resample = 0) AS weighted_r2"),
            F.expr("stddev(r2) FILTER (WHERE resample > 0) AS std_error"),
        )
        .filter("n_rows IS NOT NULL")
    )


def _compute_resample_totals(
    models: list[str],
    centres: np.ndarray,
    n_resamples: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for R-squared per model and resample; resample 0 is the original data."""
    sampler = BootstrapSampler(n_resamples)
    run_starts = np.array([0])
    totals = np.zeros((len(models), len(_RESAMPLE_TOTALS), 1 + n_resamples))
    min_labels = np.full(len(models), np.inf)
    max_labels = np.full(len(models), -np.inf)
    for batch in batches:
        keys = batch["draw_key"].to_numpy()
        copies = batch["copies"].to_numpy()
        claims, exposure = (
            batch[name].to_numpy()[:, None] for name in ("claims", "exposure")
        )
        predictions = np.array(batch["predictions"].flatten()).reshape(
            keys.size, len(models)
        )
        label, has_prediction = claims / exposure, ~np.isnan(predictions)
        unweighted_terms = (
            1,
            label - centres,
            (label - centres) ** 2,
            (label - predictions) ** 2,
        )
        terms = (1, *(exposure * term for term in unweighted_terms))
        values = np.dstack(
            [np.where(has_prediction, term, 0) for term in terms]
        ).reshape(keys.size, -1)
        resample_sums = sampler.sum_runs(keys, copies, values, run_starts)[0]
        totals += np.column_stack((copies @ values, resample_sums)).reshape(
            totals.shape
        )
        min_labels = np.minimum(
            min_labels, np.where(has_prediction, label, np.inf).min(axis=0)
        )
        max_labels = np.maximum(
            max_labels, np.where(has_prediction, label, -np.inf).max(axis=0)
        )
    for name, model_totals, min_label, max_label in zip(
        models, totals, min_labels, max_labels, strict=True
    ):
        constant_cols = [
            pa.repeat(value, 1 + n_resamples) for value in (name, min_label, max_label)
        ]
        yield pa.record_batch(
            [np.arange(1 + n_resamples), *constant_cols, *model_totals],
            _RESAMPLE_COLUMNS,
        )
