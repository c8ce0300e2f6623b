"""Model training, tuning and persistence."""

import logging

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewood.jobs import backtest, build, ingest, score
from ratewood.models import (
    custom,
    mllib,
    poisson,
    scoring,
    segments,
    tuning,
    validation,
)
from ratewood.models.forest import Forest
from ratewood.models.training import ForestSettings, TrainingSet
from ratewood.models.vectors import build_mean_imputer, build_vector_encoder
from ratewood.operators.cells import VOLUME_COLUMNS
from ratewood.operators.prepare import validate_rows, filter_usable_rows, with_rate
from ratewood.operators.requests import deduplicate_requests
from ratewood.operators.scores import r2
from ratewood.operators.splits import with_folds
from ratewood.plans.dataset import (
    PRODUCTION_MODEL,
    NEXT_MODEL,
    Dataset,
    get_scratch_model_store,
)
from ratewood.schema import CATEGORICAL_FEATURES, RateSpec
from ratewood.workspace import new_scratch_path, stage

log = logging.getLogger(__name__)

# Numeric features available in scoring requests.
REQUEST_NUMERIC_FEATURES = ("vehpower", "vehage", "drivage", "bonusmalus")


def _load_policies_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_folds(filter_usable_rows(Dataset(spark, data_dir).policies()))


def _predict_cells(training_set: TrainingSet, forest: Forest) -> DataFrame:
    return forest.predict(
        training_set.cells.select(*CATEGORICAL_FEATURES, *VOLUME_COLUMNS)
    )


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder and a forest on all usable policies and predict each observed cell's rate."""
    training_set = TrainingSet.of(
        validate_rows(Dataset(spark, data_dir).policies()).rows
    )
    return _predict_cells(training_set, training_set.fit())


def regional_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one shallow forest per region in a single job.

    Each cell is scored with its region's forest. Use ``models.load(name).for_level(region)`` to
    load the forest for a single region.
    """
    training_set = TrainingSet.of(Dataset(spark, data_dir).policies())
    forests = training_set.fit_per_level(ForestSettings(max_depth=3), "region")
    get_scratch_model_store(spark).save("regional", forests)
    return _predict_cells(training_set, forests)


def fit_single_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the portfolio with a single greedy tree and return the leaf details for each cell."""
    return segments.segment_portfolio(Dataset(spark, data_dir).policies())


def tree_depth_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the depth of a single tree with five-fold cross-validation."""
    return tuning.search_tree_depth(_load_policies_with_folds(spark, data_dir)).drop(
        "n_rows"
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate all twelve forest sizes, refit the best on all usable rows and save it."""
    search_result = tuning.run_grid_search(_load_policies_with_folds(spark, data_dir))
    get_scratch_model_store(spark).save(NEXT_MODEL, search_result.best)
    return search_result.scores


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job.

    Returns each usable policy's split and prediction, with the selected hyperparameters and the
    test R-squared.
    """
    policies_path = Dataset(spark, data_dir).location("policies")
    build_result = build.build_model(
        spark, policies_path, new_scratch_path(spark, "models"), NEXT_MODEL
    )
    return build_result.trial.rows.select(
        "row_no",
        "is_test",
        "prediction",
        F.lit(build_result.forest.n_trees).alias("n_trees"),
        F.lit(build_result.forest.max_depth).alias("max_depth"),
        F.lit(build_result.trial.test_r2["prediction"]).cast("double").alias("test_r2"),
    )


def build_and_score_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run from scratch: ingest the CSVs, train and save a model, load it and score all requests."""
    dataset = Dataset(spark, data_dir)
    model_store = get_scratch_model_store(spark)
    policies_path = new_scratch_path(spark, "policies")
    output_path = new_scratch_path(spark, "scored-requests")
    ingest.ingest_if_absent(
        spark,
        dataset.deliveries,
        policies_path,
        new_scratch_path(spark, "rejected-lines"),
    )
    build.build_model(spark, policies_path, model_store.folder, NEXT_MODEL)
    requests_path = dataset.location("scoring_requests")
    scoring_result = score.score_requests(
        spark, model_store, requests_path, output_path, NEXT_MODEL
    )
    return scoring_result.rows.select("request_id", "status", "prediction")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model with a new forest, reload it and score requests with both copies."""
    dataset = Dataset(spark, data_dir)
    model_store = get_scratch_model_store(spark)
    training_set = TrainingSet.of(dataset.policies())
    model_store.save(NEXT_MODEL, dataset.model_in_service())
    fitted_model = training_set.fit()
    model_store.save(NEXT_MODEL, fitted_model)
    requests_df = fitted_model.predict(
        deduplicate_requests(dataset.requests()), "null", "fitted_prediction"
    )
    return scoring.score(requests_df, model_store.load(NEXT_MODEL)).selectExpr(
        "request_id", "status", "fitted_prediction", "prediction AS loaded_prediction"
    )


def forest_with_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from forests with and without numeric features, on the same split."""
    evaluation = build.evaluate_numeric_features(Dataset(spark, data_dir).policies())
    return evaluation.rows.select(
        "row_no", "is_test", "base_prediction", "full_prediction"
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable policy with the forest trained on the other four folds."""
    predictions_df = validation.predict_out_of_fold(
        _load_policies_with_folds(spark, data_dir)
    )
    return with_rate(predictions_df, name="label").select(
        "row_no", "fold", "label", "prediction"
    )


def out_of_bag_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable policy with the trees whose bootstrap samples exclude it."""
    predictions_df = stage(
        validation.predict_out_of_bag(Dataset(spark, data_dir).policies())
    )
    log.info("weighted out-of-bag R-squared: %s", r2(predictions_df, weight="weight"))
    return predictions_df.drop("weight")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout scores by training fraction, to show if more data would help."""
    return validation.compute_learning_curve(
        filter_usable_rows(Dataset(spark, data_dir).policies())
    )


def retrain_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the updated policies and score each with both the old and the new model."""
    dataset = Dataset(spark, data_dir)
    evaluation = build.retrain_model(
        dataset.policies(),
        dataset.updates(),
        dataset.model_in_service(),
        get_scratch_model_store(spark),
        NEXT_MODEL,
    )
    labelled_df = with_rate(evaluation.rows, name="label")
    return labelled_df.select(
        "idpol", "label", "is_test", "old_prediction", "new_prediction"
    )


def backtest_monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's new policies with a forest trained on the portfolio before that month."""
    dataset = Dataset(spark, data_dir)
    return backtest.backtest_monthly(dataset.policies(), dataset.updates()).predictions


def refresh_leaf_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the production model's leaf rates and save the result under a new name."""
    dataset = Dataset(spark, data_dir)
    model_name = f"{PRODUCTION_MODEL}_refreshed"
    return build.refresh(
        dataset.policies(),
        dataset.model_in_service(),
        get_scratch_model_store(spark),
        model_name,
    )


def poisson_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors of the multiplicative Poisson tariff used as the forest's baseline."""
    return poisson.fit_poisson_factors(Dataset(spark, data_dir).policies())


def boosted_trees_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the forest's features; return predictions and holdout score."""
    policies_df = Dataset(spark, data_dir).policies()
    evaluation = build.build_boosted_challenger(
        policies_df, get_scratch_model_store(spark), "boosted"
    )
    test_r2 = F.lit(evaluation.test_r2["prediction"]).cast("double").alias("test_r2")
    return evaluation.rows.select("row_no", "is_test", "prediction", test_r2)


def tune_custom_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a ridge regression's penalty using the forest's grid search and holdout procedure."""
    ridge = LinearRegression(solver="normal")
    param_grid = ParamGridBuilder().addGrid(ridge.regParam, [0.01, 0.1, 1.0]).build()
    policies_df = Dataset(spark, data_dir).policies()
    tuning_result = mllib.tune_estimator(
        policies_df, build_vector_encoder(), ridge, param_grid, merge_alike=True
    )
    get_scratch_model_store(spark).save("ridge", tuning_result.model)
    return tuning_result.scores


def score_custom_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three MLlib models, then load each by name and score all requests with it.

    The models are weighted and unweighted Poisson regressions on the numeric features, and
    gradient-boosted trees.
    """
    dataset = Dataset(spark, data_dir)
    model_store = get_scratch_model_store(spark)
    policies_df = dataset.policies()
    preprocessing_stages = [build_mean_imputer(REQUEST_NUMERIC_FEATURES)]
    regression = GeneralizedLinearRegression(family="poisson", tol=1e-9, maxIter=200)
    for model_name, weighted in ("weighted", True), ("unweighted", False):
        spec = RateSpec(
            categorical=(), numeric=REQUEST_NUMERIC_FEATURES, weighted=weighted
        )
        model_store.save(
            model_name,
            custom.fit_custom_model(
                policies_df, preprocessing_stages, regression, spec
            ),
        )
    model_store.save("boosted", mllib.fit_boosted_trees(policies_df))

    requests_df = deduplicate_requests(dataset.requests(), *REQUEST_NUMERIC_FEATURES)
    for model_name in "weighted", "unweighted", "boosted":
        requests_df = model_store.load(model_name).predict(
            requests_df, "null", f"{model_name}_prediction"
        )
    return requests_df.drop(*CATEGORICAL_FEATURES, *REQUEST_NUMERIC_FEATURES)
