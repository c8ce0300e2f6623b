"""Model explanations and the spread of predictions across trees.

Shapley values, partial dependence and permutation importance all score the portfolio with some
feature levels swapped. Rows are aggregated by the levels that stay fixed, and only the cells that
a swap can produce from them are scored. This requires neither a row-level cross join nor
sampling.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.metrics import DECIMALS, moments_about
from ratewood.functions.values import literal_array, quoted
from ratewood.models.encoder import slot_column
from ratewood.models.forest import Forest
from ratewood.models.walking import Traversal
from ratewood.operators.cells import compute_stable_totals, sum_columns
from ratewood.operators.joins import look_up, salted_join
from ratewood.operators.ordering import get_top_n_per_group
from ratewood.operators.prepare import has_exposure, filter_usable_rows
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint

_MEAN_PREDICTION = "sum(prediction * weight) / sum(weight)"
_COMBINATIONS_PER_TASK = 2000


def _explode_by_coalition(
    cells: DataFrame, forest: Forest, coalitions: Sequence[int]
) -> DataFrame:
    """Explode encoded cells into one row per ``coalition``, a bitmask of features.

    ``inside`` holds the slots of those features and null elsewhere; ``outside`` is the complement.
    """
    slots = F.array(*forest.encoder.slot_columns)

    def mask_slots(bit: int) -> Column:
        return F.transform(
            slots, lambda slot, i: F.when(F.getbit("coalition", i) == bit, slot)
        )

    exploded = cells.withColumn(
        "coalition", F.explode(literal_array(coalitions, "int"))
    )
    return exploded.withColumns({"inside": mask_slots(1), "outside": mask_slots(0)})


def _predict_with_swaps(
    forest: Forest, cells: DataFrame, swaps: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Return the ``prediction`` for each cell a swap produces, with its source rows' ``sum_cols``.

    Args:
        cells: The portfolio cells, as returned by `_explode_by_coalition`.
        swaps: The distinct ``inside`` levels to substitute for each ``coalition``.
    """
    outside_totals = checkpoint(
        cells.groupBy("coalition", "outside").agg(*sum_columns(*sum_cols))
    )
    swaps, joined_dfs = checkpoint(swaps), []
    # Salt on whichever side of the coalition has more features, to spread it across tasks.
    is_small = F.bit_count("coalition") * 2 <= len(forest.encoder.features)
    for large_df, small_df, salt_col in (
        (outside_totals.filter(is_small), swaps.filter(is_small), "outside"),
        (swaps.filter(~is_small), outside_totals.filter(~is_small), "inside"),
    ):
        joined_dfs.append(
            salted_join(
                large_df,
                small_df,
                "coalition",
                [salt_col],
                "inner",
                _COMBINATIONS_PER_TASK,
            )
        )
    slots = enumerate(forest.encoder.slot_columns)
    merged_slots = (
        f"coalesce(inside[{i}], outside[{i}]) AS {name}" for i, name in slots
    )
    return forest.predict_encoded(
        DataFrame.unionByName(*joined_dfs).selectExpr("*", *merged_slots)
    )


def _get_singleton_coalitions(forest: Forest) -> dict[int, str]:
    return {1 << i: name for i, name in enumerate(forest.encoder.features)}


def _aggregate_weighted_cells(df: DataFrame, forest: Forest, weight: str) -> DataFrame:
    cells = df.groupBy(*forest.encoder.features).agg(F.expr(f"sum({weight}) AS weight"))
    return forest.encoder.known_rows(cells)


def _compute_coalition_values(
    forest: Forest, cells: DataFrame, swaps: DataFrame
) -> DataFrame:
    """Compute ``value``, the weighted mean prediction with each swap applied to all cells."""
    swapped = _predict_with_swaps(
        forest, cells, swaps.select("coalition", "inside").distinct(), ["weight"]
    )
    return swapped.groupBy("coalition", "inside").agg(
        F.expr(f"{_MEAN_PREDICTION} AS value")
    )


def compute_shapley_values(
    df: DataFrame, background: DataFrame, forest: Forest
) -> DataFrame:
    """Decompose the prediction of each row with known levels into a base rate and feature effects.

    The effects are exact Shapley values against the unweighted ``background`` rows.
    """
    features = forest.encoder.features
    slots = forest.encoder.slot_columns
    n = len(features)
    coalitions = range(1 << len(features))
    known_rows = forest.encoder.known_rows(df)
    swaps = _explode_by_coalition(
        checkpoint(known_rows.select(*slots).distinct()), forest, coalitions
    )
    cells = _explode_by_coalition(
        _aggregate_weighted_cells(background, forest, "1"), forest, coalitions
    )

    def shapley_weight(feature_index: int, coalition: int) -> float:
        """Return the signed weight of a coalition's value in one feature's effect."""
        is_member = coalition >> feature_index & 1
        return (2 * is_member - 1) / (
            n * math.comb(n - 1, coalition.bit_count() - is_member)
        )

    effects = []
    for i, name in enumerate(features):
        weights = literal_array(
            [shapley_weight(i, coalition) for coalition in coalitions], "double"
        )
        effect = F.sum(weights[F.col("coalition")] * F.col("value"))
        effects.append(F.round(effect, DECIMALS).alias(f"{name}_effect"))
    explanations = (
        swaps.join(
            _compute_coalition_values(forest, cells, swaps), ["coalition", "inside"]
        )
        .groupBy(*slots)
        .agg(
            F.expr("max(value) FILTER (WHERE coalition = 0) AS base_rate"),
            *effects,
            F.expr(
                f"max(value) FILTER (WHERE coalition = {coalitions[-1]}) AS prediction"
            ),
        )
    )
    return look_up(known_rows, checkpoint(explanations), slots, "inner").drop(*slots)


def compute_partial_dependence(
    df: DataFrame, forest: Forest, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compute each level's exposure-weighted partial dependence and its ``relativity``."""
    cells = _aggregate_weighted_cells(
        df.filter(has_exposure(spec)), forest, spec.exposure
    )
    levels = forest.encoder.level_table(df.sparkSession)
    singletons = _get_singleton_coalitions(forest)
    slots = (
        f"if(feature = '{n}', slot, NULL) AS {slot_column(n)}"
        for n in singletons.values()
    )
    swaps = _explode_by_coalition(levels.selectExpr(*slots), forest, [0, *singletons])
    swaps = swaps.filter("coalition = 0 OR array_max(inside) IS NOT NULL")
    values = _compute_coalition_values(
        forest, _explode_by_coalition(cells, forest, [0, *singletons]), swaps
    )
    means = checkpoint(
        values.selectExpr("array_max(inside) AS slot", "value AS mean_prediction")
    )
    baseline = means.filter("slot IS NULL").select(F.max("mean_prediction")).scalar()
    return (
        means.join(levels, "slot")
        .withColumn("relativity", F.try_divide("mean_prediction", baseline))
        .select("feature", "level", "mean_prediction", "relativity")
    )


def compute_interaction_strength(
    df: DataFrame, forest: Forest, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Measure the non-additive part of the joint effect of each pair of features.

    ``joint_variance`` is the exposure-weighted variance of the pair's partial dependence over the
    rows, and ``h_squared`` is the fraction due to interaction (Friedman and Popescu, 2008).
    """
    cells = checkpoint(
        _aggregate_weighted_cells(df.filter(has_exposure(spec)), forest, spec.exposure)
    )
    singletons = _get_singleton_coalitions(forest)
    pairs = list(combinations(singletons, 2))
    if not pairs:
        raise ValueError("an interaction takes two features")
    coalitions = [*singletons, *(left | right for left, right in pairs)]
    cells = _explode_by_coalition(cells, forest, coalitions)
    dependence = (
        cells.join(
            _compute_coalition_values(forest, cells, cells), ["coalition", "inside"]
        )
        .groupBy(*forest.encoder.slot_columns, "weight")
        .agg(
            *(
                F.expr(f"max(if(coalition = {c}, value, NULL)) AS of_{c}")
                for c in coalitions
            )
        )
    )

    def variance(value: str) -> str:
        mean, mean_square = (
            f"sum(weight * pow({value}, {n})) / sum(weight)" for n in (1, 2)
        )
        return f"greatest({mean_square} - pow({mean}, 2), 0)"

    variances = (
        f"struct('{singletons[left]}', '{singletons[right]}', {variance(f'of_{left | right}')}, "
        f"{variance(f'of_{left | right} - of_{left} - of_{right}')})"
        for left, right in pairs
    )
    return (
        dependence.selectExpr(f"array({', '.join(variances)}) AS pairs")
        .selectExpr("inline(pairs) AS (feature, other_feature, joint, interaction)")
        .selectExpr(
            "feature",
            "other_feature",
            f"round(joint, {DECIMALS}) AS joint_variance",
            f"if(joint_variance > 0, round(interaction / joint, {DECIMALS}), NULL) AS h_squared",
        )
    )


def compute_permutation_importance(
    df: DataFrame, forest: Forest, spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Compute the drop in weighted R-squared when each feature is permuted across the rows.

    This is the expected drop over all permutations, so it is deterministic and needs no seed.
    """
    totals = compute_stable_totals(
        filter_usable_rows(df, spec), forest.encoder.features, spec
    )
    known_cells = checkpoint(forest.encoder.known_rows(totals))
    # Centre labels and predictions on the mean label to avoid catastrophic cancellation.
    centre = (
        f"{known_cells.selectExpr('sum(claims) / sum(exposure)').first()[0] or 0.0!r}D"
    )
    first_moment, second_moment = moments_about(centre)
    known_cells = known_cells.selectExpr(
        "*", f"{first_moment} AS distances", f"{second_moment} AS squares"
    )
    singletons = _get_singleton_coalitions(forest)
    cells = _explode_by_coalition(known_cells, forest, [0, *singletons])
    level_counts = cells.groupBy("coalition", "inside").agg(*sum_columns("n_rows"))
    # The squared label term is the same for every permutation, so it is added at the end.
    centred_prediction = f"(prediction - {centre})"
    error = f"sum(n_rows * {centred_prediction} * ({centred_prediction} * exposure - 2 * distances))"
    errors = _predict_with_swaps(
        forest, cells, level_counts, ["distances", "exposure"]
    ).selectExpr(
        *(
            f"{error} FILTER (WHERE coalition = {c}) AS error_{c}"
            for c in [0, *singletons]
        )
    )
    grand_totals = known_cells.selectExpr(
        """struct(
            sum(n_rows) AS n_rows,
            sum(squares) AS squares,
            if(min(min_label) < max(max_label),
               sum(squares) - pow(sum(distances), 2) / sum(exposure), NULL) AS spread)"""
    )
    stack_args = ", ".join(f"'{name}', error_{bit}" for bit, name in singletons.items())
    base_r2 = "1 - try_divide(whole.squares + error_0 / whole.n_rows, whole.spread)"
    r2_drop = "try_divide((error - error_0) / whole.n_rows, whole.spread)"
    return (
        errors.withColumn("whole", grand_totals.scalar())
        .selectExpr("*", f"stack({len(singletons)}, {stack_args}) AS (feature, error)")
        .selectExpr(
            "feature",
            f"round({base_r2}, {DECIMALS}) AS base_r2",
            f"round({r2_drop}, {DECIMALS}) AS importance",
        )
    )


def compute_prediction_spread(df: DataFrame, forest: Forest) -> DataFrame:
    """Summarise the per-tree rates of each row with known levels.

    Reports the mean, standard deviation, and 5th and 95th percentiles.
    """
    p5_index, p95_index = (
        math.ceil(ventile * forest.n_trees / 20) - 1 for ventile in (1, 19)
    )

    def compute_spread(traversal: Traversal) -> dict[str, np.ndarray]:
        rates = np.sort(traversal.rates(), axis=1)
        return {
            "prediction": rates.mean(axis=1),
            "tree_std": rates.std(axis=1).round(DECIMALS),
            "low_rate": rates[:, p5_index],
            "high_rate": rates[:, p95_index],
        }

    ddl = "prediction double, tree_std double, low_rate double, high_rate double"
    summarised = forest.walk_distinct(
        forest.encoder.known_rows(df), compute_spread, ddl
    )
    return summarised.drop(*forest.encoder.slot_columns)


def rank_top_risks(
    df: DataFrame,
    forest: Forest,
    group_col: str = "region",
    limit: int = 100,
    spec: RateSpec = MOTOR_SPEC,
) -> DataFrame:
    """Return the top rows of each group by ``expected_claims``, with their ``risk_rank``."""
    scored = forest.predict(df.filter(has_exposure(spec)), "null").filter(
        "prediction IS NOT NULL"
    )
    expected = scored.selectExpr(
        *map(quoted, df.columns), f"{spec.exposure} * prediction AS expected_claims"
    )
    order = [F.round("expected_claims", DECIMALS).desc()]
    return get_top_n_per_group(expected, group_col, order, spec.key, limit, "risk_rank")
