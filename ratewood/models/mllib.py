"""MLlib estimators that use the same labels, weights, holdout split and metrics as the forest."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.models.custom import CustomModel, configure_weight_col
from ratewood.models.vectors import build_vector_encoder
from ratewood.operators.cells import compute_stable_totals, sum_columns
from ratewood.operators.prepare import prepare_training_rows, build_modelling_frame
from ratewood.operators.scores import r2, r2_of_totals
from ratewood.operators.splits import N_FOLDS, HoldoutSplit
from ratewood.schema import DEFAULT_SEED, MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint, create_local_df, staging

CELLS_PER_TASK = 100_000
PARALLEL_FITS = 4

_CANDIDATE_DDL = (
    "candidate_no int, parameters string, mean_r2 double, std_r2 double, is_best boolean, "
    "test_r2 double"
)


class ScoreEvaluator(Evaluator):
    """Wraps a metric from `ratewood.operators.scores` as an evaluator for MLlib tuning."""

    def __init__(self, score: Callable[[DataFrame], float]) -> None:
        super().__init__()
        self.score = score

    def _evaluate(self, dataset: DataFrame) -> float:
        return self.score(dataset)


class TuningResult(NamedTuple):
    """Per-candidate scores, the best model refitted on all training rows, and its holdout score."""

    scores: DataFrame
    model: CustomModel
    test_r2: float


def tune_estimator(
    rows: DataFrame,
    encoder: Estimator | Transformer,
    regressor: Estimator,
    grid: Sequence[dict[Param, object]],
    spec: RateSpec = MOTOR_SPEC,
    seed: int = DEFAULT_SEED,
    n_folds: int = N_FOLDS,
    *,
    merge_alike: bool = False,
) -> TuningResult:
    """Tune custom stages with the forest's holdout split, grid search, refit and evaluation.

    Args:
        encoder: Stage that adds ``features``. It is refitted in each fold, so it may use the label.
        regressor: Weighted by exposure if the spec is weighted and it has a ``weightCol``.
        grid: Parameter maps for either stage, e.g. from ``ParamGridBuilder``. Ties go to the first.
        merge_alike: Aggregate rows with the same fold and features into one weighted row, so that
            fits do not rescan the table. Scores still match the row-level scores. Suitable for any
            regressor that minimises weighted squared error or deviance and does not resample.
    """
    if merge_alike and not regressor.hasParam("weightCol"):
        raise ValueError("rows can be merged only for a regressor that takes weights")
    folds_df = HoldoutSplit(seed=seed).mark_with_folds(
        prepare_training_rows(rows, spec), spec.key, n_folds
    )
    if merge_alike:
        totals_df = compute_stable_totals(folds_df, ["fold", *spec.features], spec)
        modelling_df = totals_df.selectExpr(
            "*", "claims / exposure AS label", "exposure AS weight"
        )
        fold_metric, test_metric = (
            partial(r2_of_totals, weighted=flag) for flag in (False, True)
        )
    else:
        modelling_df = build_modelling_frame(folds_df, ["fold", *spec.features], spec)
        modelling_df = modelling_df.withColumn("n_rows", F.lit(1))
        fold_metric = r2
        test_metric = partial(r2, weight="weight")
    weighted_regressor = configure_weight_col(
        regressor, replace(spec, weighted=spec.weighted or merge_alike)
    )
    with staging(rows.sparkSession) as materialise:
        modelling_df = materialise(modelling_df)
        train_df = modelling_df.filter("fold >= 0")
        test_df = modelling_df.filter("fold < 0")
        if train_df.agg(*sum_columns("n_rows")).first().n_rows < 2 * n_folds:
            raise ValueError(
                f"each of the {n_folds} folds needs at least two usable rows"
            )
        cv_model = CrossValidator(
            estimator=Pipeline(stages=[encoder, weighted_regressor]),
            estimatorParamMaps=list(grid),
            evaluator=ScoreEvaluator(fold_metric),
            numFolds=n_folds,
            foldCol="fold",
            parallelism=PARALLEL_FITS,
        ).fit(train_df)
        test_r2 = test_metric(cv_model.bestModel.transform(test_df))
        model = CustomModel.of(cv_model.bestModel, train_df, spec)
    return TuningResult(
        _build_candidate_scores(rows.sparkSession, cv_model, test_r2), model, test_r2
    )


def _build_candidate_scores(
    spark: SparkSession, cv_model: CrossValidatorModel, test_r2: float
) -> DataFrame:
    best_index = cv_model.avgMetrics.index(max(cv_model.avgMetrics))
    scores = []
    for index, param_map in enumerate(cv_model.getEstimatorParamMaps()):
        cv_metrics = float(cv_model.avgMetrics[index]), float(
            cv_model.stdMetrics[index]
        )
        outcome = (True, test_r2) if index == best_index else (False, None)
        scores.append((index, _format_params(param_map), *cv_metrics, *outcome))
    return create_local_df(spark, scores, _CANDIDATE_DDL)


def _format_params(param_map: dict[Param, object]) -> str:
    return ", ".join(
        sorted(f"{param.name}={value}" for param, value in param_map.items())
    )


def aggregate_cells(rows: DataFrame, spec: RateSpec) -> DataFrame:
    """Sum ``claims`` and ``exposure`` of usable rows by feature combination.

    The result has deterministic partitioning and sort order. For squared error and Poisson loss,
    fitting on these aggregates is equivalent to fitting on the individual rows.
    """
    grouped = prepare_training_rows(rows, spec).groupBy(*spec.features)
    cells_df = checkpoint(
        grouped.agg(
            F.sum(spec.claims).alias("claims"), F.sum(spec.exposure).alias("exposure")
        )
    )
    n_partitions = cells_df.count() // CELLS_PER_TASK + 1
    return cells_df.repartition(n_partitions, *spec.features).sortWithinPartitions(
        *spec.features
    )


def fit_boosted_trees(
    rows: DataFrame,
    spec: RateSpec = MOTOR_SPEC,
    n_trees: int = 20,
    max_depth: int = 4,
    step_size: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> CustomModel:
    """Fit the encoder and exposure-weighted boosted trees, with predictions floored at zero."""
    # Round to single precision so that the summation order of exposure cannot break ties
    # between equally good splits.
    cells_df = aggregate_cells(rows, spec).selectExpr(
        *spec.features,
        "double(float(claims / exposure)) AS label",
        "double(float(exposure)) AS weight",
    )
    cells_df = checkpoint(cells_df)
    if cells_df.isEmpty():
        raise ValueError("there are no usable rows to fit boosted trees on")
    gbt = GBTRegressor(
        weightCol="weight",
        predictionCol="_boosted",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=seed,
    )
    floor = SQLTransformer(
        statement="SELECT *, greatest(_boosted, 0) AS prediction FROM __THIS__"
    )
    pipeline = Pipeline(stages=[*build_vector_encoder(spec).getStages(), gbt, floor])
    return CustomModel.of(pipeline.fit(cells_df), cells_df, spec)
