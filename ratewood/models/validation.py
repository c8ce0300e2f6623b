"""Out-of-sample evaluation: out-of-fold and out-of-bag predictions, and learning curves."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array, quoted
from ratewood.models.bootstrap import BootstrapSampler, to_single_samples
from ratewood.models.training import DEFAULT_FOREST, ForestSettings, TrainingSet
from ratewood.models.tuning import get_training_folds
from ratewood.models.walking import Traversal
from ratewood.operators.cells import (
    unpivot_levels,
    cell_totals,
    compute_stable_totals,
    sum_columns,
)
from ratewood.operators.scores import r2, compute_r2_by_group
from ratewood.operators.splits import N_FOLDS, HoldoutSplit, fraction_to_row_count
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import repartition_if_needed

LEARNING_CURVE_FRACTIONS = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0)


def compute_weighted_r2(
    scored_df: DataFrame,
    prediction_columns: Sequence[str] = ("prediction",),
    spec: RateSpec = MOTOR_SPEC,
) -> dict[str, float]:
    """Return the exposure-weighted R-squared of each prediction column on the same valid rows."""
    label = f"{spec.claims} / {spec.exposure}"
    return {
        name: r2(scored_df, label, name, spec.exposure) for name in prediction_columns
    }


def find_single_fold_levels(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Return the levels that occur in only one ``fold`` and so are unseen by that fold's model."""
    levels_df = unpivot_levels(cell_totals(df, spec, ["fold"]), spec.categorical)
    return (
        levels_df.groupBy("feature", "level")
        .agg(
            F.min("fold").alias("fold"),
            F.max("fold").alias("last_fold"),
            *sum_columns("n_rows"),
        )
        .filter("fold = last_fold")
        .drop("last_fold")
    )


def predict_out_of_fold(
    df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    spec: RateSpec = MOTOR_SPEC,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add a ``prediction`` to each row from a forest fitted on every ``fold`` but its own."""
    forests = TrainingSet.of(df, spec, part="fold").fit_members(
        settings, get_training_folds(n_folds)
    )
    predictions_df = forests.predict(df.withColumn("member", F.col("fold")), "zero")
    return predictions_df.select(*map(quoted, df.columns), "prediction")


def predict_out_of_bag(
    df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    spec: RateSpec = MOTOR_SPEC,
) -> DataFrame:
    """Predict each valid row using only the trees whose bootstrap sample excluded it.

    Bootstrap draws are recomputed from the row's key, so they are neither stored nor joined.

    Returns:
        The key, ``label``, ``weight``, ``oob_trees`` and ``prediction``. The prediction is null
        if the row has no out-of-bag trees.
    """
    if not settings.bootstrap:
        raise ValueError("without resampling no row is out of bag")
    training_set = TrainingSet.of(df, spec)
    forest = training_set.fit(settings, by_row=True)
    sampler = BootstrapSampler(settings.n_trees)

    def sum_oob_rates(traversal: Traversal) -> dict[str, np.ndarray]:
        draw_keys = traversal.rows["draw_key"].to_numpy()
        oob_mask = (sampler.draw(draw_keys, np.ones_like(draw_keys)) == 0)[
            :, traversal.tree_numbers
        ]
        return {
            "oob_trees": oob_mask.sum(axis=1),
            "total": (traversal.rates() * oob_mask).sum(axis=1),
        }

    columns = [spec.key, *spec.features]
    samples_df = to_single_samples(training_set.rows, columns, spec, settings.seed)
    encoded_df = forest.encoder.encode(repartition_if_needed(samples_df, spec.key))
    sorted_df = encoded_df.sortWithinPartitions(F.hash(*forest.encoder.slot_columns))
    oob_df = forest.walk(
        sorted_df, sum_oob_rates, "oob_trees int, total double", ["draw_key"]
    )
    return oob_df.selectExpr(
        spec.key,
        "claims / exposure AS label",
        "exposure AS weight",
        "oob_trees",
        "try_divide(total, oob_trees) AS prediction",
    )


def compute_learning_curve(
    df: DataFrame,
    fractions: Sequence[float] = LEARNING_CURVE_FRACTIONS,
    settings: ForestSettings = DEFAULT_FOREST,
    spec: RateSpec = MOTOR_SPEC,
) -> DataFrame:
    """Fit forests on nested random subsets of the training rows and score them on one holdout.

    A ``test_r2`` that is still rising and well below ``train_r2`` suggests that more data would
    help. All forests are trained in one pass over the valid rows in ``df``.

    Returns:
        ``train_share``, ``n_train``, ``n_test``, and exposure-weighted ``train_r2``, ``test_r2``.
    """
    fractions = sorted(set(fractions))
    if not fractions or fractions[0] <= 0 or fractions[-1] > 1:
        raise ValueError("shares must lie above 0 and not above 1")

    def compute_step_sizes(n_train: int) -> list[int]:
        boundaries = [
            0,
            *(fraction_to_row_count(n_train, fraction) for fraction in fractions),
            n_train,
        ]
        return [end - start for start, end in pairwise(boundaries)]

    split_df = HoldoutSplit(seed=settings.seed).mark_with_parts(
        df, compute_step_sizes, spec.key, "step"
    )
    training_set = TrainingSet.of(split_df.filter("NOT is_test"), spec, part="step")
    forests = training_set.fit_members(
        settings, [range(step + 1) for step in range(len(fractions))]
    )
    evaluation_df = (
        compute_stable_totals(split_df, ["step", *spec.features], spec)
        .selectExpr("*", f"explode(sequence(0, {len(fractions) - 1})) AS member")
        .filter("step <= member")
    )
    predictions_df = forests.predict(evaluation_df, "zero").selectExpr(
        "*", "step < 0 AS is_test"
    )
    scores_df = compute_r2_by_group(
        predictions_df, ["member", "is_test"], weighted=True
    )
    train_fraction = literal_array(fractions, "double")[F.col("member")]
    return scores_df.groupBy(train_fraction.alias("train_share")).agg(
        F.expr("max(n_rows) FILTER (WHERE NOT is_test) AS n_train"),
        F.expr("max(n_rows) FILTER (WHERE is_test) AS n_test"),
        F.expr("max(r2) FILTER (WHERE NOT is_test) AS train_r2"),
        F.expr("max(r2) FILTER (WHERE is_test) AS test_r2"),
    )
