"""Check that stochastic models are calibrated and competitive with a greedy tree baseline."""

import math
from collections import Counter

import numpy as np
import pytest

from ratewood.plans import preparation, training
from ratewood.plans.loading_sql import INGESTED_POLICIES, MERGED_POLICIES
from ratewood.plans.scoring_sql import SCORED_POLICIES
from ratewood.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tests.brute_force import assign_folds, fit_predict_greedy_tree, r2
from tests.support import run_sql, load_usable_policies

CELL_COLUMNS = list(CATEGORICAL_FEATURES)
USABLE_FILTER = "claimnb >= 0 AND exposure > 0 AND isfinite(exposure)"


@pytest.fixture(scope="module")
def policies(large_data):
    return load_usable_policies(large_data)


@pytest.fixture(scope="module")
def requests(large_data):
    distinct_requests = run_sql(
        "SELECT DISTINCT * FROM scoring_requests", large_data
    ).df()
    return distinct_requests[["request_id", *CELL_COLUMNS]]


def join_one_to_one(rows, result, key="row_no"):
    """Join the rows to the query result, asserting exactly one result row per join key."""
    result = result.toPandas()
    joined = rows.merge(
        result, on=key, suffixes=("", "_result"), validate="many_to_one"
    )
    assert len(joined) == len(rows)
    assert len(result) == len(rows.drop_duplicates(key))
    return joined


def score(rows, prediction):
    return r2(rows.label, prediction, rows.exposure)


def fit_predict_single_tree(train, rows, depth, numeric=()):
    """Fit a greedy tree on `train`, pre-aggregated by features for speed, and predict `rows`."""
    grouped = train.groupby([*CELL_COLUMNS, *numeric], dropna=False)
    totals = grouped[["claimnb", "exposure"]].transform("sum")
    return fit_predict_greedy_tree(
        train.assign(**totals)[grouped.cumcount() == 0], rows, depth, numeric
    )


def score_single_tree(train, rows, depth=6, numeric=()):
    return score(rows, fit_predict_single_tree(train, rows, depth, numeric).prediction)


def assert_calibrated(rows, column="prediction"):
    assert (rows[column] * rows.exposure).sum() == pytest.approx(
        rows.claimnb.sum(), rel=0.05
    )
    assert rows[column].between(rows.label.min(), rows.label.max()).all()


def assert_equal_within_cells(rows, column="prediction", by=()):
    assert rows.groupby([*CELL_COLUMNS, *by], dropna=False)[column].nunique().max() == 1


def split(rows):
    assert rows.is_test.sum() == math.ceil(len(rows) / 5)
    return rows[~rows.is_test], rows[rows.is_test]


def test_split_fraction_is_consistent_across_groups(spark, large_data, policies):
    rows = join_one_to_one(policies, preparation.train_test_split(spark, large_data))
    rows["is_test"] = rows["split"] == "test"
    split(rows)
    for grouping in [*CELL_COLUMNS, rows.claimnb > 0, rows.row_no // 1000]:
        groups = rows.groupby(grouping, dropna=False).is_test.agg(["mean", "size"])
        groups = groups[groups["size"] >= 500]
        assert (abs(groups["mean"] - 0.2) <= 2 / np.sqrt(groups["size"])).all()


def test_grouped_split_is_unbiased_for_duplicate_policy_ids(
    spark, large_data, policies
):
    rows = join_one_to_one(
        policies, preparation.grouped_train_test_split(spark, large_data)
    )
    rows["is_test"] = rows["split"] == "test"
    grouped = rows.groupby(
        [rows.idpol, rows.row_no.where(rows.idpol.isna())], dropna=False
    )
    assert grouped.is_test.nunique().max() == 1
    groups = grouped.agg(is_test=("is_test", "first"), n_rows=("is_test", "size"))
    split(groups)
    duplicate_is_test = groups.is_test[groups.n_rows > 1]
    assert abs(duplicate_is_test.mean() - 0.2) <= 2 / math.sqrt(len(duplicate_is_test))


def test_forest(spark, large_data, policies):
    rows = join_one_to_one(
        policies, training.fit_forest(spark, large_data), CELL_COLUMNS
    )
    assert_calibrated(rows)
    assert score(rows, rows.prediction) >= 0.95 * score_single_tree(rows, rows)
    assert (
        rows.n_rows == rows.groupby(CELL_COLUMNS, dropna=False).row_no.transform("size")
    ).all()


def test_regional_forests(spark, large_data, policies):
    rows = join_one_to_one(
        policies, training.regional_forests(spark, large_data), CELL_COLUMNS
    )
    for _, region in rows.groupby("region", dropna=False):
        assert region.prediction.between(region.label.min(), region.label.max()).all()
        if region.claimnb.sum() >= 1000:
            assert_calibrated(region)
            assert score(region, region.prediction) >= 0.9 * score_single_tree(
                region, region, 3
            )


@pytest.mark.parametrize(
    "query", [training.build_model, training.boosted_trees_challenger]
)
def test_holdout_score(spark, large_data, policies, query):
    rows = join_one_to_one(policies, query(spark, large_data))
    train, test = split(rows)
    assert_calibrated(train)
    assert_equal_within_cells(rows)
    assert list(rows.test_r2.unique()) == [
        pytest.approx(score(test, test.prediction), abs=1e-10)
    ]
    assert rows.test_r2[0] >= score_single_tree(train, test) - 0.003


def test_grid_search(spark, large_data, policies):
    scores = training.grid_search_cv(spark, large_data).toPandas()
    folds = assign_folds(len(policies))
    assert (
        len(scores.drop_duplicates(["max_depth", "n_trees", "fold"]))
        == len(scores)
        == 60
    )
    assert (scores.n_rows == np.bincount(folds)[scores.fold]).all()
    means = scores.groupby(["max_depth", "n_trees"]).fold_r2.transform("mean")
    assert np.allclose(scores.mean_r2, means, rtol=0, atol=1e-12)
    assert list(scores.mean_r2[scores.is_best]) == [scores.mean_r2.max()] * 5
    for depth in (3, 12):
        baseline_scores = []
        for fold in range(5):
            held_out = policies[folds == fold]
            baseline = fit_predict_single_tree(policies[folds != fold], held_out, depth)
            baseline_scores.append(r2(held_out.label, baseline.prediction))
        assert (
            scores.mean_r2[scores.max_depth == depth].min()
            >= np.mean(baseline_scores) - 0.001
        )


def test_numeric_features_improve_holdout_score(spark, large_data, policies):
    complete_rows = policies[
        np.isfinite(policies[list(NUMERIC_FEATURES)].astype(float)).all(axis=1)
    ]
    rows = join_one_to_one(
        complete_rows, training.forest_with_numeric_features(spark, large_data)
    )
    train, test = split(rows)
    assert_equal_within_cells(rows, "base_prediction")
    for column, numeric in [
        ("base_prediction", ()),
        ("full_prediction", NUMERIC_FEATURES),
    ]:
        assert_calibrated(train, column)
        assert (
            score(test, test[column])
            >= score_single_tree(train, test, 6, numeric) - 0.003
        )
    assert score(test, test.full_prediction) > score(test, test.base_prediction)


def test_out_of_fold_predictions(spark, large_data, policies):
    rows = join_one_to_one(
        policies, training.out_of_fold_predictions(spark, large_data)
    )
    assert (rows.fold == assign_folds(len(rows))).all()
    assert_equal_within_cells(rows, by=["fold"])
    baselines = [
        fit_predict_single_tree(rows[rows.fold != i], rows[rows.fold == i], 6)
        for i in range(5)
    ]
    baseline_score = score(
        rows, np.concatenate([baseline.prediction for baseline in baselines])
    )
    assert score(rows, rows.prediction) >= baseline_score - 0.003


def test_out_of_bag_predictions(spark, large_data, policies, caplog):
    caplog.set_level("INFO", "ratewood")
    rows = join_one_to_one(policies, training.out_of_bag_predictions(spark, large_data))
    logged_r2 = caplog.text.partition("out-of-bag R-squared: ")[2].split()[0]
    assert float(logged_r2) == pytest.approx(score(rows, rows.prediction))
    oob_prob = math.exp(-1)
    assert rows.oob_trees.mean() == pytest.approx(100 * oob_prob, abs=0.1)
    assert rows.oob_trees.std() == pytest.approx(
        math.sqrt(100 * oob_prob * (1 - oob_prob)), abs=0.1
    )
    assert score(rows, rows.prediction) == pytest.approx(
        score_single_tree(rows, rows), abs=0.01
    )


def test_learning_curve_train_test_gap_shrinks(spark, large_data, policies):
    curve = training.learning_curve(spark, large_data).orderBy("train_share").toPandas()
    n_test = math.ceil(len(policies) / 5)
    assert (curve.n_test == n_test).all()
    assert np.allclose(
        curve.n_train, curve.train_share * (len(policies) - n_test), rtol=0, atol=1
    )
    assert curve.test_r2.iloc[-1] > curve.test_r2.iloc[0]
    gap = curve.train_r2 - curve.test_r2
    assert gap.iloc[-1] < gap.iloc[0]


def test_retraining(spark, large_data):
    current_policies = run_sql(
        f"FROM ({MERGED_POLICIES}) WHERE {USABLE_FILTER}", large_data
    ).df()
    rows = join_one_to_one(
        current_policies, training.retrain_after_updates(spark, large_data), "idpol"
    )
    train, _ = split(rows)
    assert (rows.label == rows.claimnb / rows.exposure).all()
    assert_calibrated(train, "new_prediction")
    assert_equal_within_cells(rows, "new_prediction")
    assert score(train, train.new_prediction) >= 0.95 * score_single_tree(
        train, train, 9
    )
    assert rows.new_prediction.notna().all()
    assert 0 < rows.old_prediction.isna().mean() < 0.05
    old_rates_sql = (
        f"SELECT DISTINCT {', '.join(CELL_COLUMNS)}, prediction FROM policies"
    )
    old_rates = run_sql(
        f"{old_rates_sql} JOIN ({SCORED_POLICIES}) USING (row_no)", large_data
    ).df()
    matched = rows.merge(old_rates, on=CELL_COLUMNS)
    assert len(matched) > 0.99 * len(rows)
    assert np.allclose(
        matched.old_prediction, matched.prediction, rtol=1e-12, equal_nan=True
    )


def test_backtest_trains_on_portfolio_as_of_month_start(spark, large_data):
    first_versions_sql = """SELECT *, date_trunc('month', updated_at) AS month, claimnb / exposure AS label
        FROM policy_updates ANTI JOIN policies USING (idpol) WHERE idpol IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY idpol ORDER BY updated_at, update_id) = 1"""
    new_policies = run_sql(
        f"FROM ({first_versions_sql}) WHERE {USABLE_FILTER}", large_data
    ).df()
    rows = join_one_to_one(
        new_policies, training.backtest_monthly_retraining(spark, large_data), "idpol"
    )
    for month, month_rows in rows.groupby("month"):
        prior_updates_sql = f"(FROM policy_updates WHERE updated_at < '{month}')"
        snapshot_sql = MERGED_POLICIES.replace("policy_updates", prior_updates_sql)
        train = run_sql(f"FROM ({snapshot_sql}) WHERE {USABLE_FILTER}", large_data).df()
        assert set(zip(month_rows.month_start, month_rows.n_train)) == {
            (month.date(), len(train))
        }
        rows.loc[month_rows.index, "of_tree"] = fit_predict_single_tree(
            train, month_rows, 6
        ).prediction
    assert (rows.label == rows.label_result).all()
    assert_equal_within_cells(rows, by=["month"])
    assert score(rows, rows.prediction) == pytest.approx(
        score(rows, rows.of_tree), abs=0.015
    )


def test_save_load_round_trip_preserves_predictions(
    spark, large_data, policies, requests
):
    responses = join_one_to_one(
        requests, training.model_save_load(spark, large_data), "request_id"
    )
    is_known = np.all(
        [responses[column].isin(set(policies[column])) for column in CELL_COLUMNS],
        axis=0,
    )
    assert ((responses.status == "ok") == is_known).all()
    assert (responses.fitted_prediction.notna() == is_known).all()
    assert responses.fitted_prediction.equals(responses.loaded_prediction)
    rows = policies.merge(
        responses[is_known].drop_duplicates(CELL_COLUMNS), on=CELL_COLUMNS
    )
    assert score(rows, rows.loaded_prediction) > 0


def test_model_built_from_csv_separates_high_and_low_risk(spark, large_data, requests):
    records = run_sql(
        f"FROM ({INGESTED_POLICIES}) WHERE {USABLE_FILTER}", large_data
    ).df()
    responses = join_one_to_one(
        requests, training.build_and_score_from_csv(spark, large_data), "request_id"
    )
    level_counts = [
        responses[column].map(Counter(records[column])) for column in CELL_COLUMNS
    ]
    min_level_count = np.min(level_counts, axis=0)
    assert set(responses.status[min_level_count == 0]) == {"unseen_level"}
    assert set(responses.status[min_level_count >= 20]) == {"ok"}
    rows = records.merge(
        responses[responses.status == "ok"].drop_duplicates(CELL_COLUMNS),
        on=CELL_COLUMNS,
    )
    totals = rows.groupby(rows.prediction > rows.prediction.median())[
        ["claimnb", "exposure"]
    ].sum()
    low_risk_rate, high_risk_rate = totals.claimnb / totals.exposure
    assert high_risk_rate > 1.5 * low_risk_rate


def test_custom_estimator_is_tuned_and_scored(spark, large_data):
    scores = training.tune_custom_estimator(spark, large_data).toPandas()
    (best,) = scores[scores.is_best].itertuples()
    assert best.mean_r2 == scores.mean_r2.max()
    assert scores.mean_r2.nunique() == len(scores) > 1
    assert best.test_r2 > 0.02
