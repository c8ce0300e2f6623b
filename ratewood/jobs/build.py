"""Training jobs that fit models on the policy table, save them and report holdout metrics."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.functions.values import is_finite
from ratewood.jobs.ingest import read_policies
from ratewood.models.forest import Forest
from ratewood.models.mllib import fit_boosted_trees
from ratewood.models.refresh import compute_leaf_rates, with_leaf_rates
from ratewood.models.store import ModelFolder
from ratewood.models.training import (
    DEFAULT_FOREST,
    ForestSettings,
    TrainingSet,
    fit_forest,
)
from ratewood.models.tuning import DEFAULT_GRID, Grid, run_grid_search
from ratewood.models.validation import compute_weighted_r2
from ratewood.operators.history import get_current_policies
from ratewood.operators.joins import look_up
from ratewood.operators.prepare import is_usable, validate_rows, with_rate
from ratewood.operators.splits import TEST_FRACTION, HoldoutSplit
from ratewood.schema import (
    DEFAULT_SEED,
    MOTOR_SPEC,
    NUMERIC_FEATURES,
    POLICY_COLUMNS,
    POLICY_SCHEMA,
    RateSpec,
)
from ratewood.sources.tables import read_table
from ratewood.workspace import checkpoint, stage

log = logging.getLogger(__name__)


def prepare_data(spark: SparkSession, table: str) -> DataFrame:
    """Read the policy columns and add the ``claim_freq`` label. No rows are dropped or cleaned."""
    return with_rate(read_table(spark, table, POLICY_SCHEMA))


@dataclass(frozen=True)
class HoldoutResult:
    """Usable rows with ``is_test`` and prediction columns, and each model's holdout R-squared."""

    rows: DataFrame
    test_r2: dict[str, float]
    n_unusable: int


@dataclass(frozen=True)
class BuildResult:
    forest: Forest
    search_scores: DataFrame
    trial: HoldoutResult


def _judge(
    df: DataFrame, prediction_cols: list[str], n_unusable: int, spec: RateSpec
) -> HoldoutResult:
    """Compute and log exposure-weighted R-squared on the test rows scored by every model."""
    test_r2 = compute_weighted_r2(
        df.filter("is_test").dropna(subset=prediction_cols), prediction_cols, spec
    )
    for name, value in test_r2.items():
        log.info("weighted holdout R-squared of %s: %s", name, value)
    return HoldoutResult(df, test_r2, n_unusable)


def build_model(
    spark: SparkSession,
    table: str,
    model_dir: str,
    model_name: str,
    seed: int = DEFAULT_SEED,
    grid: Grid = DEFAULT_GRID,
    test_fraction: float = TEST_FRACTION,
    spec: RateSpec = MOTOR_SPEC,
    *,
    strict: bool = False,
) -> BuildResult:
    """Tune a forest on the training split, save it and evaluate it on the holdout set.

    Test rows are excluded from the vocabulary, grid search and fit. The holdout metric is reported
    but never blocks the save. Unusable rows are counted and dropped, or fail the job if ``strict``.
    """
    validated = validate_rows(
        read_policies(spark, table), is_usable(spec), strict=strict
    )
    split_df = HoldoutSplit(test_fraction, seed).mark_with_folds(
        validated.rows, spec.key
    )
    search_result = run_grid_search(
        split_df.filter("NOT is_test"), grid, spec, seed=seed
    )
    forest = search_result.best.pinned()
    log.info("chose %d trees of depth %d", forest.n_trees, forest.max_depth)
    ModelFolder(spark, model_dir).save(model_name, forest)
    holdout_result = _judge(
        forest.predict(split_df, "zero"), ["prediction"], validated.n_unusable, spec
    )
    return BuildResult(forest, search_result.scores, holdout_result)


def retrain_model(
    policies: DataFrame,
    updates: DataFrame,
    old_forest: Forest,
    models: ModelFolder,
    new_name: str,
    seed: int = DEFAULT_SEED,
) -> HoldoutResult:
    """Retrain a forest on the current policies with the same size and a new vocabulary.

    The new forest is saved as ``new_name``. The returned rows include ``old_prediction`` and
    ``new_prediction``.
    """
    categorical = tuple(old_forest.encoder.categorical)
    numeric = tuple(old_forest.encoder.bin_edges)
    spec = RateSpec(key="idpol", categorical=categorical, numeric=numeric)
    required_cols = (spec.key, spec.claims, spec.exposure, *spec.features)
    unused_cols = [name for name in POLICY_COLUMNS if name not in required_cols]
    current_df = get_current_policies(
        policies.drop(*unused_cols), updates.drop(*unused_cols)
    )
    validated = validate_rows(stage(current_df.select(*required_cols)))
    split_df = HoldoutSplit(seed=seed).mark(validated.rows, spec.key)
    settings = ForestSettings(old_forest.n_trees, old_forest.max_depth, seed=seed)
    new_forest = fit_forest(split_df.filter("NOT is_test"), settings, spec)
    models.save(new_name, new_forest)
    scored_df = old_forest.pinned().predict(split_df, "null", "old_prediction")
    scored_df = new_forest.pinned().predict(scored_df, "zero", "new_prediction")
    return _judge(
        scored_df, ["old_prediction", "new_prediction"], validated.n_unusable, spec
    )


def refresh(
    policies: DataFrame, old_forest: Forest, models: ModelFolder, new_name: str
) -> DataFrame:
    """Save a copy of the forest with re-estimated leaf rates, and return one row per leaf."""
    leaf_rates = checkpoint(compute_leaf_rates(policies, old_forest))
    models.save(new_name, with_leaf_rates(old_forest, leaf_rates))
    return leaf_rates


def evaluate_numeric_features(
    policies: DataFrame,
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES,
    settings: ForestSettings = DEFAULT_FOREST,
    spec: RateSpec = MOTOR_SPEC,
) -> HoldoutResult:
    """Compare forests fitted with and without numeric features on the same holdout split.

    Only rows whose numeric features are all finite are used. The returned rows include
    ``base_prediction`` and ``full_prediction``.
    """
    all_finite = F.least(F.lit(True), *map(is_finite, numeric_features))
    validated = validate_rows(policies, is_usable(spec) & all_finite)
    split_df = HoldoutSplit(seed=settings.seed).mark(validated.rows, spec.key)
    training_set = TrainingSet.of(
        split_df.filter("NOT is_test"), replace(spec, numeric=())
    )
    full_forest = training_set.with_numeric(numeric_features).fit(settings)
    scored_df = full_forest.predict(split_df, "zero", "full_prediction")
    scored_df = (
        training_set.fit(settings)
        .pinned()
        .predict(scored_df, "zero", "base_prediction")
    )
    return _judge(
        scored_df, ["base_prediction", "full_prediction"], validated.n_unusable, spec
    )


def build_boosted_challenger(
    policies: DataFrame,
    models: ModelFolder,
    model_name: str,
    seed: int = DEFAULT_SEED,
    spec: RateSpec = MOTOR_SPEC,
) -> HoldoutResult:
    """Fit, save and evaluate gradient-boosted trees on the same split as `build_model`."""
    validated = validate_rows(policies, is_usable(spec))
    split_df = HoldoutSplit(seed=seed).mark(validated.rows, spec.key)
    model = fit_boosted_trees(split_df.filter("NOT is_test"), spec, seed=seed)
    models.save(model_name, model)
    cell_predictions = model.predict(split_df.select(*spec.features).distinct(), "zero")
    scored_df = look_up(split_df, checkpoint(cell_predictions), spec.features)
    return _judge(scored_df, ["prediction"], validated.n_unusable, spec)
