"""Naive row-level reference implementations of the models, used to verify the library."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from ratewood.schema import CATEGORICAL_FEATURES


def r2(label: Sequence, prediction: Sequence, weight: Sequence | None = None) -> float:
    label = np.asarray(label)
    prediction = np.asarray(prediction)
    variance = np.average(
        (label - np.average(label, weights=weight)) ** 2, weights=weight
    )
    return 1 - np.average((label - prediction) ** 2, weights=weight) / variance


def get_feature_levels(df: pd.DataFrame) -> list[tuple[str, str | None]]:
    """Return the (feature, level) pair of each one-hot column, in tie-breaking order."""
    return [
        (name, level)
        for name in CATEGORICAL_FEATURES
        for level in sorted(set(df[name]), key=lambda value: (value is None, value))
    ]


def one_hot_encode(
    df: pd.DataFrame, levels: Sequence[tuple[str, str | None]]
) -> np.ndarray:
    indicators = [
        df[name].isna() if level is None else df[name] == level
        for name, level in levels
    ]
    return np.column_stack(indicators)


def fit_predict_greedy_tree(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    max_depth: int,
    numeric_features: Sequence[str] = (),
) -> pd.DataFrame:
    """Fit a tree and return ``leaf_depth``, ``leaf_rows`` and ``prediction`` for ``test_df``.

    Every categorical level and every numeric threshold is evaluated at each node.
    """
    levels = get_feature_levels(train_df)
    x_train, x_test = (
        np.column_stack(
            [one_hot_encode(df, levels), df[list(numeric_features)].to_numpy(float)]
        )
        for df in (train_df, test_df)
    )
    claims = train_df.claimnb.to_numpy(float)
    exposure = train_df.exposure.to_numpy(float)
    encoded_columns = [np.unique(column, return_inverse=True) for column in x_train.T]
    leaf_stats = np.empty((len(test_df), 3))

    def get_candidate_splits(train_idx: np.ndarray) -> list[tuple[float, int, float]]:
        candidates = []
        node_claims = claims[train_idx]
        node_exposure = exposure[train_idx]
        for column, (unique_values, codes) in enumerate(encoded_columns):
            c, w = (
                np.bincount(codes[train_idx], weights)
                for weights in (node_claims, node_exposure)
            )
            nonempty_bins = np.flatnonzero(w)
            values = unique_values[nonempty_bins]
            c = c[nonempty_bins]
            w = w[nonempty_bins]
            left_scores = c.cumsum()[:-1] ** 2 / w.cumsum()[:-1]
            right_scores = (c[::-1].cumsum() ** 2 / w[::-1].cumsum())[::-1][1:]
            gains = left_scores + right_scores - c.sum() ** 2 / w.sum()
            candidates += zip(gains, [column] * len(gains), values[1:], strict=True)
        return candidates

    def grow_tree(train_idx: np.ndarray, test_idx: np.ndarray, depth: int) -> None:
        splits = get_candidate_splits(train_idx) if depth < max_depth else []
        best_gain = max((gain for gain, _, _ in splits), default=0)
        if best_gain <= 1e-9:
            leaf_stats[test_idx] = (
                depth,
                len(train_idx),
                claims[train_idx].sum() / exposure[train_idx].sum(),
            )
            return
        _, column, threshold = next(
            split for split in splits if split[0] >= best_gain * (1 - 1e-9)
        )
        for is_right in (False, True):
            grow_tree(
                train_idx[(x_train[train_idx, column] >= threshold) == is_right],
                test_idx[(x_test[test_idx, column] >= threshold) == is_right],
                depth + 1,
            )

    grow_tree(np.arange(len(train_df)), np.arange(len(test_df)), 0)
    return pd.DataFrame(
        leaf_stats, test_df.index, ["leaf_depth", "leaf_rows", "prediction"]
    )


def assign_folds(n_rows: int) -> np.ndarray:
    folds = np.array_split(np.arange(n_rows), 5)
    return np.repeat(np.arange(5), [len(fold) for fold in folds])


def fit_poisson_factors(df: pd.DataFrame) -> list[tuple[str, str | None, float]]:
    """Fit a ridge Poisson regression on unaggregated rows using Newton's method."""
    levels = get_feature_levels(df)
    design = np.column_stack([np.ones(len(df)), one_hot_encode(df, levels)])
    claims = df.claimnb.to_numpy(float)
    exposure = df.exposure.to_numpy(float)
    penalty = np.diag([0.0] + [1.0] * len(levels))
    coefficients = np.zeros(len(penalty))
    coefficients[0] = np.log(claims.sum() / exposure.sum())
    for _ in range(50):
        expected = exposure * np.exp(design @ coefficients)
        gradient = design.T @ (expected - claims) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            design.T * expected @ design + penalty, gradient
        )
    terms = [("base", None), *levels]
    return [
        (*term, factor)
        for term, factor in zip(terms, np.exp(coefficients), strict=True)
    ]


def fit_predict_poisson_rates(
    train_df: pd.DataFrame,
    test_df: pd.DataFrame,
    numeric_features: Sequence[str],
    weights: Sequence[float],
) -> np.ndarray:
    """Predict rates by Poisson regression on numeric features, imputing with training means."""
    means = train_df[list(numeric_features)].astype(float).mean()
    weights = np.asarray(weights)
    x_train, x_test = (
        np.c_[
            np.ones(len(df)),
            (df[list(numeric_features)].astype(float) - means).fillna(0),
        ]
        for df in (train_df, test_df)
    )
    label = train_df.label.to_numpy()
    coefficients = np.zeros(x_train.shape[1])
    coefficients[0] = np.log(np.average(label, weights=weights))
    for _ in range(100):
        rate = np.exp(x_train @ coefficients)
        gradient = x_train.T @ (weights * (rate - label))
        coefficients -= np.linalg.solve(
            x_train.T * (weights * rate) @ x_train, gradient
        )
    return np.exp(x_test @ coefficients)
