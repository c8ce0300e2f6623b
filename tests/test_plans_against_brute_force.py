"""Check queries that have no SQL equivalent against brute-force reference implementations."""

import numpy as np
import pytest

from ratewood.plans import evaluation, profiling, scoring, training
from ratewood.schema import CATEGORICAL_FEATURES
from tests import brute_force
from tests.support import assert_same_rows, run_sql, load_usable_policies


@pytest.fixture(params=["small_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_single_tree(spark, data):
    rows = load_usable_policies(data)
    leaves = brute_force.fit_predict_greedy_tree(rows, rows, 6).astype(
        {"leaf_depth": int, "leaf_rows": int}
    )
    expected = rows[list(CATEGORICAL_FEATURES)].join(leaves).drop_duplicates()
    assert_same_rows(
        training.fit_single_tree(spark, data), expected.itertuples(index=False)
    )


def test_tree_depth_search(spark, data):
    rows = load_usable_policies(data)
    folds = brute_force.assign_folds(len(rows))

    def score_fold(depth, fold):
        held_out = rows[folds == fold]
        predictions = brute_force.fit_predict_greedy_tree(
            rows[folds != fold], held_out, depth
        )
        return brute_force.r2(held_out.label, predictions.prediction)

    scores = {
        depth: [score_fold(depth, fold) for fold in range(5)] for depth in (3, 6, 9, 12)
    }
    best_depth = max(scores, key=lambda depth: np.mean(scores[depth]))
    expected = [
        (depth, fold, score, np.mean(fold_scores), depth == best_depth)
        for depth, fold_scores in scores.items()
        for fold, score in enumerate(fold_scores)
    ]
    assert_same_rows(training.tree_depth_cv(spark, data), expected)


def test_poisson_factors(spark, data):
    expected = brute_force.fit_poisson_factors(load_usable_policies(data))
    assert_same_rows(training.poisson_baseline(spark, data), expected)


def test_standard_error_matches_row_level_bootstrap(spark, small_data):
    scored = scoring.score_table(spark, small_data).where("status = 'ok'").toPandas()
    rows = load_usable_policies(small_data).merge(scored, on="row_no")
    samples = rows[["label", "prediction", "exposure"]].to_numpy()
    rng = np.random.default_rng(0)
    bootstrap_scores = [
        brute_force.r2(*rng.choice(samples, len(rows)).T) for _ in range(3000)
    ]

    result = (
        evaluation.r2_standard_error(spark, small_data)
        .where("model_name = 'freq_v3'")
        .first()
    )

    assert result.n_rows == len(rows)
    assert result.weighted_r2 == pytest.approx(brute_force.r2(*samples.T), abs=1e-12)
    assert result.std_error == pytest.approx(np.std(bootstrap_scores), rel=0.15)


@pytest.mark.parametrize("data", ["large_data", "odd_data"], indirect=True)
def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    result = profiling.approx_feature_quantiles(spark, data).orderBy("pct").toPandas()
    assert result.feature.nunique() == 6
    for feature, quantiles in result.groupby("feature"):
        sql = f"SELECT {feature} AS value FROM policies WHERE isfinite({feature}) ORDER BY 1"
        values = run_sql(sql, data).df().value.to_numpy(float)
        min_rank = np.searchsorted(values, quantiles.quantile_value) + 1
        max_rank = np.searchsorted(values, quantiles.quantile_value, side="right")
        target_rank = quantiles.pct * len(values) / 100
        assert list(quantiles.pct) == list(range(1, 100))
        assert (quantiles.n_values == len(values)).all()
        assert (min_rank <= max_rank).all()
        assert (
            abs(np.clip(target_rank, min_rank, max_rank) - target_rank)
            <= 0.001 * len(values) + 1
        ).all()
        assert quantiles.quantile_value.is_monotonic_increasing


@pytest.mark.parametrize(
    "data", ["large_data", "odd_data", "empty_data"], indirect=True
)
def test_approx_distinct_counts_are_within_tolerance(spark, data):
    sql = """
        SELECT grouping(region) = 1, region, count(*), count(DISTINCT idpol),
               count(DISTINCT (area, vehbrand, vehgas, region,
                               vehpower, vehage, drivage, bonusmalus))
        FROM policies GROUP BY ROLLUP (region)"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, data).fetchall()}
    result = {
        row[:2]: row[2:]
        for row in profiling.approx_distinct_profiles(spark, data).collect()
    }
    assert result.keys() == exact.keys()
    for group, (n_rows, *counts) in exact.items():
        assert result[group] == (
            n_rows,
            *(pytest.approx(n, rel=0.05, abs=2) for n in counts),
        )
