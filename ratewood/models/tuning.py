"""Cross-validated grid search over tree depth and number of trees.

Truncating a greedy tree gives the same result as training it to that depth, and the first trees
of a forest form a smaller forest. So only the largest candidate is trained for each fold, and the
others are derived from it. A forest on all folds is trained in the same passes and then truncated
to the best parameters, which avoids a separate refit.
"""

from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array
from ratewood.models.forest import Forest
from ratewood.models.splitting import LEAF
from ratewood.models.training import ForestSettings, TrainingSet
from ratewood.models.walking import Traversal
from ratewood.operators.cells import compute_stable_totals
from ratewood.operators.scores import compute_r2_by_group
from ratewood.operators.splits import N_FOLDS
from ratewood.schema import DEFAULT_SEED, MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint, create_local_df

_SCORES_DDL = (
    "max_depth int, n_trees int, fold int, n_rows long, fold_r2 double, mean_r2 double, "
    "is_best boolean"
)


@dataclass(frozen=True)
class Grid:
    """Hyperparameter grid with every combination of depth and number of trees."""

    depths: tuple[int, ...] = (3, 6, 9, 12)
    sizes: tuple[int, ...] = (100, 200, 300)

    def __post_init__(self) -> None:
        if min(self.depths, default=-1) < 0 or min(self.sizes, default=0) < 1:
            raise ValueError("a grid needs depths from 0 and sizes from 1")

    @property
    def candidates(self) -> list[tuple[int, int]]:
        """The (depth, size) pairs in tie-breaking order."""
        return sorted({(depth, size) for depth in self.depths for size in self.sizes})


DEFAULT_GRID = Grid()


class GridSearchResult(NamedTuple):
    """Per-fold scores of all candidates, and the best model refitted on all folds."""

    scores: DataFrame
    best: Forest


def get_training_folds(n_folds: int) -> list[list[int]]:
    """Return the training folds for each held-out fold."""
    return [
        [part for part in range(n_folds) if part != fold] for fold in range(n_folds)
    ]


def predict_truncated(
    forest: Forest, cells_df: DataFrame, candidates: list[tuple[int, int]]
) -> DataFrame:
    """Predict encoded cells with the forest truncated to each candidate's depth and size.

    Returns one row per cell and candidate, adding ``max_depth``, ``n_trees`` and ``prediction``.
    """

    def predict_candidates(traversal: Traversal) -> dict[str, np.ndarray]:
        rates_by_depth = {
            depth: traversal.rates(depth)
            for depth in {depth for depth, _ in candidates}
        }
        mean_rates = [
            rates_by_depth[depth][:, :size].mean(axis=1) for depth, size in candidates
        ]
        return {"predictions": np.column_stack(mean_rates)}

    predictions_df = forest.walk_cells(
        cells_df, predict_candidates, "predictions array<double>"
    )
    depths, sizes = (
        literal_array(values, "int") for values in zip(*candidates, strict=True)
    )
    return (
        predictions_df.selectExpr(
            *cells_df.columns, "posexplode_outer(predictions) AS (cut, prediction)"
        )
        .filter("cut IS NOT NULL")
        .withColumns(
            {"max_depth": depths[F.col("cut")], "n_trees": sizes[F.col("cut")]}
        )
        .drop("cut")
    )


def run_grid_search(
    df: DataFrame,
    grid: Grid = DEFAULT_GRID,
    spec: RateSpec = MOTOR_SPEC,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> GridSearchResult:
    """Cross-validate every candidate using the ``fold`` column, and refit the best on all folds.

    Training is weighted by exposure, but scoring is not: a candidate's score is the mean of its
    unweighted per-fold R-squared. Ties are broken by lower depth, then by fewer trees.

    Raises:
        ValueError: A fold has fewer than two valid rows and cannot be scored.
    """
    training_set = TrainingSet.of(df, spec, part="fold")
    fold_counts = dict(training_set.cells.groupBy("part").sum("n_rows").collect())
    if min(fold_counts.get(fold, 0) for fold in range(n_folds)) < 2:
        raise ValueError(f"each of the {n_folds} folds needs at least two usable rows")
    max_settings = ForestSettings(max(grid.sizes), max(*grid.depths, 1), seed=seed)
    forests = training_set.fit_members(
        max_settings, [*get_training_folds(n_folds), range(n_folds)]
    )
    scores_df = _compute_fold_scores(training_set, forests, grid, n_folds)
    best_row = scores_df.filter("is_best").first()
    return GridSearchResult(
        scores_df,
        _truncate_forest(forests.member(n_folds), best_row.n_trees, best_row.max_depth),
    )


def search_tree_depth(
    df: DataFrame,
    depths: tuple[int, ...] = DEFAULT_GRID.depths,
    spec: RateSpec = MOTOR_SPEC,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return scores as in `run_grid_search`, for a single tree without bootstrapping."""
    training_set = TrainingSet.of(df, spec, part="fold")
    trees = training_set.fit_members(
        ForestSettings.single_tree(max(*depths, 1)), get_training_folds(n_folds)
    )
    return _compute_fold_scores(training_set, trees, Grid(depths, (1,)), n_folds).drop(
        "n_trees"
    )


def _compute_fold_scores(
    training_set: TrainingSet, forests: Forest, grid: Grid, n_folds: int
) -> DataFrame:
    spec = training_set.spec
    precomputed_df = None if spec.numeric else training_set.cells
    totals_df = compute_stable_totals(
        training_set.rows, ["part", *spec.features], spec, precomputed_df
    )
    validation_df = forests.encoder.encode(totals_df).drop(*spec.categorical)
    fold_forests = forests.with_trees(forests.trees.filter(F.col("member") < n_folds))
    predictions_df = predict_truncated(
        fold_forests, validation_df.withColumnRenamed("part", "member"), grid.candidates
    )
    candidate_folds_df = create_local_df(
        totals_df.sparkSession,
        [
            (*candidate, fold)
            for candidate in grid.candidates
            for fold in range(n_folds)
        ],
        "max_depth int, n_trees int, member int",
    )
    padded_df = predictions_df.unionByName(candidate_folds_df, allowMissingColumns=True)
    fold_scores_df = compute_r2_by_group(
        padded_df, candidate_folds_df.columns, weighted=False
    ).drop("exposure")
    scores = sorted(fold_scores_df.collect())
    mean_r2 = {
        params: fmean(row.r2 for row in scores if row[:2] == params)
        for params in grid.candidates
    }
    best_params = max(
        grid.candidates, key=lambda params: np.nan_to_num(mean_r2[params], nan=-np.inf)
    )
    rows = [(*row, mean_r2[row[:2]], row[:2] == best_params) for row in scores]
    return create_local_df(totals_df.sparkSession, rows, _SCORES_DDL)


def _truncate_forest(forest: Forest, n_trees: int, max_depth: int) -> Forest:
    """Keep the first ``n_trees`` trees and prune them to ``max_depth``.

    Nodes are in breadth-first order, so a pruned tree is a prefix of each node array.
    """
    node_count_expr = f"""aggregate(array_repeat(0, {max_depth}), 1,
        (kept, step) -> greatest(kept, array_max(slice(on_children, 1, kept)) + 1))"""
    pruned_array_exprs = [
        f"transform(slice({name}, 1, n_kept), (link, node) -> "
        f"if(on_children[node] < n_kept, link, {LEAF})) AS {name}"
        for name in ("slots", "off_children", "on_children")
    ]
    trees_df = (
        forest.trees.filter(F.col("tree_no") < n_trees)
        .withColumn("n_kept", F.expr(node_count_expr))
        .selectExpr("tree_no", *pruned_array_exprs, "slice(rates, 1, n_kept) AS rates")
    )
    return forest.with_trees(checkpoint(trees_df), n_trees=n_trees, max_depth=max_depth)
