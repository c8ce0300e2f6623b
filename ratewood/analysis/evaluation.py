"""Evaluation metrics that compare model predictions with observed claims.

Each model is evaluated on the usable rows whose levels it knows. Rows are aggregated by cell before
scoring, so each report scans the table once, regardless of the number of models and trees.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.metrics import (
    DECIMALS,
    label_total_aggregates,
    poisson_deviance,
)
from ratewood.models.forest import Forest
from ratewood.models.scoring import get_used_features, predict_per_model
from ratewood.models.tuning import DEFAULT_GRID, Grid, predict_truncated
from ratewood.operators.cells import (
    VOLUME_COLUMNS,
    aggregate_by_level,
    compute_stable_totals,
    sum_columns,
)
from ratewood.operators.ordering import with_running_total
from ratewood.operators.prepare import filter_usable_rows
from ratewood.operators.scores import compute_r2_by_group
from ratewood.operators.splits import N_FOLDS, with_folds
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import create_local_df

ForestsByName = Mapping[str, Forest]


def _aggregate_label_totals(
    df: DataFrame, forests: Iterable[Forest], spec: RateSpec, *group_cols: Column | str
) -> DataFrame:
    """Compute `label_total_aggregates` of usable rows by ``group_cols`` and all model features."""
    return (
        filter_usable_rows(df, spec)
        .groupBy(*group_cols, *get_used_features(forests))
        .agg(*label_total_aggregates(spec))
    )


def _aggregate_scored_totals(
    df: DataFrame, forest: Forest, spec: RateSpec
) -> DataFrame:
    cells = forest.predict(_aggregate_label_totals(df, [forest], spec), "null").filter(
        "prediction IS NOT NULL"
    )
    return cells.withColumn("expected_claims", F.expr("prediction * exposure"))


def _with_empty_groups(
    totals: DataFrame, groups: Sequence[tuple], ddl: str
) -> DataFrame:
    """Append a null-filled row per group, so that empty groups still appear in the result."""
    padding = create_local_df(totals.sparkSession, groups, ddl)
    return totals.unionByName(padding, allowMissingColumns=True)


def weighted_r2(
    df: DataFrame, forests: ForestsByName, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compute each model's exposure-weighted R-squared, the holdout evaluation metric."""
    totals = compute_stable_totals(
        filter_usable_rows(df, spec), get_used_features(forests.values()), spec
    )
    groups = [(name,) for name in forests]
    scored = _with_empty_groups(
        predict_per_model(totals, forests), groups, "model_name string"
    )
    return compute_r2_by_group(scored, ["model_name"], weighted=True).withColumnRenamed(
        "r2", "weighted_r2"
    )


def compute_r2_by_fold(
    df: DataFrame,
    forests: ForestsByName,
    spec: RateSpec = MOTOR_SPEC,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute each model's unweighted R-squared, the tuning metric, on contiguous folds."""
    rows_with_folds = with_folds(filter_usable_rows(df, spec), spec.key, n_folds)
    totals = compute_stable_totals(
        rows_with_folds, ["fold", *get_used_features(forests.values())], spec
    )
    groups = [(name, fold) for name in forests for fold in range(n_folds)]
    ddl = "model_name string, fold int"
    scored = _with_empty_groups(predict_per_model(totals, forests), groups, ddl)
    return compute_r2_by_group(scored, ["model_name", "fold"], weighted=False).drop(
        "exposure"
    )


def compute_deviance(
    df: DataFrame, forests: ForestsByName, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compute Poisson deviance per unit of exposure for each model and a flat-rate baseline."""
    scored = predict_per_model(
        _aggregate_label_totals(df, forests.values(), spec), forests
    )
    return (
        scored.groupBy("model_name")
        .agg(
            *sum_columns(*VOLUME_COLUMNS, "claim_logs"),
            F.sum(poisson_deviance("prediction")).alias("own"),
            F.expr("min(min_label) < max(max_label) AS varies"),
        )
        .withColumn("flat", poisson_deviance("claims / exposure"))
        .selectExpr(
            "model_name",
            "n_rows",
            "own / exposure AS mean_deviance",
            "flat / exposure AS flat_deviance",
            "if(varies, 1 - try_divide(own, flat), NULL) AS explained",
        )
    )


def compute_gini(
    df: DataFrame, forests: ForestsByName, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compute each model's exposure-weighted Gini index and that of a perfect ranking."""
    label = F.expr(f"{spec.claims} / {spec.exposure} AS label")
    scored = predict_per_model(
        _aggregate_label_totals(df, forests.values(), spec, label), forests
    )
    totals_by_rate = (
        scored.unpivot(
            ["model_name", *VOLUME_COLUMNS], ["prediction", "label"], "ranking", "rate"
        )
        .groupBy("model_name", "ranking", F.round("rate", DECIMALS).alias("rate"))
        .agg(*sum_columns(*VOLUME_COLUMNS))
    )
    lorenz_area = (
        "sum(exposure * (claims_before + claims / 2) / claims_total) / sum(exposure)"
    )
    return (
        with_running_total(totals_by_rate, ["model_name", "ranking"], "rate", "claims")
        .filter("claims_total > 0")
        .groupBy("model_name", "ranking")
        .agg(
            *sum_columns("n_rows"),
            F.expr(f"round(1 - 2 * {lorenz_area}, {DECIMALS}) AS gini"),
        )
        .groupBy("model_name")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.expr("max(gini) FILTER (WHERE ranking = 'prediction') AS gini"),
            F.expr("max(gini) FILTER (WHERE ranking = 'label') AS best_gini"),
        )
    )


def compute_actual_vs_expected(
    df: DataFrame, forest: Forest, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compare actual and expected claims per level; a ``ratio`` far from 1 indicates mispricing."""
    cells = _aggregate_scored_totals(df, forest, spec)
    return aggregate_by_level(
        cells, spec.categorical, [*VOLUME_COLUMNS, "expected_claims"]
    ).selectExpr(
        "feature",
        "level",
        "n_rows",
        "exposure",
        "claims AS actual_claims",
        "expected_claims",
        "try_divide(claims, expected_claims) AS ratio",
    )


def build_lift_table(
    df: DataFrame, forest: Forest, n_bands: int = 10, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compare actual and predicted frequency in equal-exposure bands of ascending prediction."""
    totals_by_rate = (
        _aggregate_scored_totals(df, forest, spec)
        .groupBy(F.round("prediction", DECIMALS).alias("rate"))
        .agg(*sum_columns(*VOLUME_COLUMNS, "expected_claims"))
    )
    band_position = f"round({n_bands} * exposure_before / exposure_total, {DECIMALS})"
    return (
        with_running_total(totals_by_rate, [], "rate", "exposure")
        .groupBy(F.expr(f"int(least({n_bands}, 1 + floor({band_position}))) AS band"))
        .agg(*sum_columns("n_rows", "exposure", "claims", "expected_claims"))
        .selectExpr(
            "* EXCEPT (expected_claims)",
            "claims / exposure AS actual_frequency",
            "expected_claims / exposure AS predicted_frequency",
        )
    )


def compare_claim_counts_to_poisson(
    df: DataFrame, forest: Forest, max_claims: int = 4, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compare the claim count distribution with a Poisson distribution at the predicted rates.

    An excess of rows with multiple claims indicates risk heterogeneity that the model does not
    capture. The last row covers ``max_claims`` or more.
    """
    scored = forest.predict(filter_usable_rows(df, spec), "null").filter(
        "prediction IS NOT NULL"
    )
    # Cap the mean at 1000: beyond that, small counts have zero probability and pow() could overflow.
    mean = f"least(prediction * {spec.exposure}, 1000)"
    probabilities = [
        f"exp(-{mean}) * pow({mean}, {k}) / factorial({k})" for k in range(max_claims)
    ]
    expected = [f"coalesce(sum({probability}), 0)" for probability in probabilities]
    expected.append(f"greatest(count(*) - ({' + '.join(expected)}), 0)")
    counts = (
        f"struct({k}, count_if(least({spec.claims}, {max_claims}) = {k}), {expected[k]})"
        for k in range(max_claims + 1)
    )
    return scored.selectExpr(f"array({', '.join(counts)}) AS counts").selectExpr(
        "inline(counts) AS (n_claims, actual_rows, expected_rows)"
    )


def compare_versions(
    df: DataFrame, old_forest: Forest, new_forest: Forest, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compare actual and expected claims, banded by the ratio of new to old prediction.

    Each band spans 0.1 of the ratio: band 10 is no change, and band 20 is double or more.
    """
    cells = old_forest.predict(
        _aggregate_label_totals(df, [old_forest, new_forest], spec), "null", "old"
    )
    scaled_ratio = f"round(try_divide(10 * new, old), {DECIMALS})"
    return (
        new_forest.predict(cells, "null", "new")
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .groupBy(F.expr(f"int(floor(least({scaled_ratio}, 20))) AS band"))
        .agg(
            *sum_columns("n_rows", "exposure"),
            F.expr("sum(claims) AS actual_claims"),
            F.expr("sum(old * exposure) AS old_expected"),
            F.expr("sum(new * exposure) AS new_expected"),
        )
    )


def compute_r2_by_forest_size(
    df: DataFrame,
    forests: ForestsByName,
    grid: Grid = DEFAULT_GRID,
    spec: RateSpec = MOTOR_SPEC,
) -> DataFrame:
    """Compute weighted R-squared for each forest truncated to every grid size within its own."""
    totals = compute_stable_totals(
        filter_usable_rows(df, spec), get_used_features(forests.values()), spec
    )
    groups = []
    prediction_dfs = [totals.limit(0).withColumn("prediction", F.lit(0.0))]
    for name, forest in forests.items():
        candidates = [
            (d, n)
            for d, n in grid.candidates
            if d <= forest.max_depth and n <= forest.n_trees
        ]
        if candidates:
            groups += [(name, n_trees, depth) for depth, n_trees in candidates]
            cells = forest.encoder.known_rows(totals).drop(*forest.encoder.categorical)
            predictions = predict_truncated(forest, cells, candidates)
            prediction_dfs.append(predictions.withColumn("model_name", F.lit(name)))
    all_predictions = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), prediction_dfs
    )
    scored = _with_empty_groups(
        all_predictions, groups, "model_name string, n_trees int, max_depth int"
    )
    keys = ["model_name", "n_trees", "max_depth"]
    return compute_r2_by_group(scored, keys, weighted=True).selectExpr(
        *keys, "r2 AS weighted_r2"
    )
