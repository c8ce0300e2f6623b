import math
from dataclasses import replace
from functools import partial
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from ratewood.models import (
    encoder,
    growing,
    growing_by_level,
    mllib,
    poisson,
    training,
    tuning,
    validation,
)
from ratewood.models.bootstrap import BootstrapSampler, to_single_samples
from ratewood.models.training import ForestSettings, TrainingSet, fit_forest
from ratewood.models.vectors import build_vector_encoder
from ratewood.operators import joins
from ratewood.operators.prepare import filter_usable_rows
from ratewood.operators.splits import HoldoutSplit, with_folds
from ratewood.plans.dataset import Dataset
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import session_settings
from tests import brute_force
from tests.support import assert_same_rows, make_policies_df, load_usable_policies

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=6, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark, odd_data):
    return filter_usable_rows(Dataset(spark, odd_data).policies())


def predictions(forest, df):
    scored_rows = forest.predict(df, "zero").orderBy("row_no").collect()
    return np.array([row.prediction for row in scored_rows])


@pytest.mark.parametrize("copies", [1, 5, 32, 33, 10**12])
def test_bootstrap_draws_are_poisson_and_independent(copies):
    counts = BootstrapSampler(200).draw(np.arange(1000) * 7919, np.full(1000, copies))
    assert counts.mean() == pytest.approx(copies, abs=0.01 * math.sqrt(copies))
    assert counts.var() == pytest.approx(copies, rel=0.02)
    assert abs(np.corrcoef(counts[:, 1:].ravel(), counts[:, :-1].ravel())[0, 1]) < 0.01
    assert (
        BootstrapSampler(7).draw(np.arange(9) * 7919, np.full(9, copies))
        == counts[:9, :7]
    ).all()


def test_deep_tree_predicts_observed_claim_frequency_per_cell(spark):
    cells = {
        "A": [(0, 1.0), (1, 0.25)],
        "D": [(1, 0.5), (2, 0.5), (0, 0.25)],
        None: [(0, 0.5)],
    }
    df = make_policies_df(
        spark,
        [{"area": a, "claimnb": c, "exposure": e} for a in cells for c, e in cells[a]],
    )
    tree = fit_forest(df, ForestSettings.single_tree(6))
    assert predictions(tree, df) == pytest.approx([0.8, 0.8, 2.4, 2.4, 2.4, 0])


def test_unit_exposure_gives_unweighted_fit(spark):
    df = make_policies_df(spark, [{"claimnb": 1, "exposure": 0.4}, {}])
    rates_df = df.selectExpr("*", "claimnb / exposure AS rate", "1 AS one")
    tree = fit_forest(
        rates_df, ForestSettings.single_tree(1), RateSpec(claims="rate", exposure="one")
    )
    assert list(predictions(tree, rates_df)) == [1.25, 1.25]


def test_weights_are_optional(spark):
    df = make_policies_df(
        spark, [{"claimnb": 1, "exposure": 0.4}, {}, {"exposure": 0.0}]
    )
    tree = fit_forest(df, ForestSettings.single_tree(1), RateSpec(weighted=False))
    assert list(predictions(tree, df)) == [1.25] * 3


def test_trees_match_greedy_reference_on_bootstrap_samples(rows, odd_data):
    pdf = load_usable_policies(odd_data)
    samples = (
        to_single_samples(rows, ["row_no"], MOTOR_SPEC, SMALL_FOREST_SETTINGS.seed)
        .orderBy("row_no")
        .toPandas()
    )
    counts = BootstrapSampler(SMALL_FOREST_SETTINGS.n_trees).draw(
        samples.draw_key.to_numpy(), samples.copies.to_numpy()
    )
    resamples = [
        pdf.loc[pdf.index.repeat(tree_counts.astype(int))] for tree_counts in counts.T
    ]
    rates = np.transpose(
        [
            brute_force.fit_predict_greedy_tree(resample, pdf, 3).prediction
            for resample in resamples
        ]
    )

    forest = TrainingSet.of(rows).fit(SMALL_FOREST_SETTINGS, by_row=True)
    oob_df = validation.predict_out_of_bag(rows, SMALL_FOREST_SETTINGS)

    assert predictions(forest, rows) == pytest.approx(rates.mean(axis=1))
    expected = [
        (
            row_no,
            int(oob_mask.sum()),
            tree_rates[oob_mask].mean() if oob_mask.any() else None,
        )
        for row_no, tree_rates, oob_mask in zip(
            pdf.row_no, rates, counts == 0, strict=True
        )
    ]
    assert_same_rows(oob_df.select("row_no", "oob_trees", "prediction"), expected)


def test_numeric_split_thresholds_are_exact(rows, odd_data):
    numeric_cols = ("vehage", "vehpower")
    non_null_df = rows.dropna(subset=numeric_cols)
    pdf = load_usable_policies(odd_data).dropna(subset=list(numeric_cols))
    tree = fit_forest(
        non_null_df, ForestSettings.single_tree(4), RateSpec(numeric=numeric_cols)
    )
    expected = brute_force.fit_predict_greedy_tree(pdf, pdf, 4, numeric_cols).prediction
    assert predictions(tree, non_null_df) == pytest.approx(expected.to_numpy())


def test_rare_tail_values_are_split_candidates_unless_max_bins_is_set(spark):
    densities = [*range(300), *[0] * 3000]
    df = make_policies_df(
        spark, [{"density": float(x), "claimnb": int(x == 297)} for x in densities]
    )
    pdf = df.toPandas()
    spec = RateSpec(numeric=("density",))
    tree = fit_forest(df, ForestSettings.single_tree(2), spec)
    binned_tree = fit_forest(
        df, ForestSettings.single_tree(2), replace(spec, max_bins=128)
    )
    expected = brute_force.fit_predict_greedy_tree(pdf, pdf, 2, spec.numeric).prediction
    assert list(predictions(tree, df)) == list(expected) == list(pdf.claimnb)
    assert tree.encoder.bin_edges == {"density": [297, 298]}
    assert binned_tree.encoder.bin_edges == {"density": [275]}


@pytest.mark.parametrize("numeric", [(), ("vehage",)])
def test_trees_with_empty_bootstrap_sample_are_kept_at_any_depth(spark, numeric):
    df = make_policies_df(spark, [{"claimnb": 1}, {"claimnb": 1, "vehage": 9}])
    forest = fit_forest(df, ForestSettings(100, 40), RateSpec(numeric=numeric))
    assert sorted(row.tree_no for row in forest.trees.collect()) == list(range(100))
    assert list(predictions(forest, df)) == [1, 1]


def test_all_folds_share_one_pass_per_tree_level(rows, monkeypatch):
    def get_oof_predictions():
        return validation.predict_out_of_fold(folds_df, SMALL_FOREST_SETTINGS).select(
            "row_no", "prediction"
        )

    folds_df = with_folds(rows)
    expected = get_oof_predictions().collect()
    next_levels_spy = mock.Mock(wraps=growing_by_level._next_levels)
    monkeypatch.setattr(training, "MAX_TASK_CELLS", 0)
    monkeypatch.setattr(growing_by_level, "_next_levels", next_levels_spy)
    assert_same_rows(get_oof_predictions(), expected)
    assert next_levels_spy.call_count == SMALL_FOREST_SETTINGS.max_depth


@pytest.mark.parametrize("rows_per_task", [training.ROWS_PER_TASK, 400])
def test_each_fold_trains_in_separate_task_with_one_row_per_cell(
    spark, monkeypatch, rows_per_task
):
    def report_input_size(growth, blocks, groups, schema, table):
        (member,) = groups[table["member"][0].as_py()]
        return pa.Table.from_pylist(
            [{"member": member, "tree_no": table.num_rows}], schema
        )

    monkeypatch.setattr(growing, "_grow_block", report_input_size)
    monkeypatch.setattr(growing, "DRAWS_PER_CHUNK", 160)
    monkeypatch.setattr(training, "ROWS_PER_TASK", rows_per_task)
    df = make_policies_df(
        spark, [{"area": "AB"[i % 2], "exposure": i + 1.0} for i in range(3000)]
    )
    trees_df = TrainingSet.of(df).fit_members(ForestSettings(1, 2), [[0]] * 3).trees
    assert_same_rows(trees_df.select("member", "tree_no"), [(0, 2), (1, 2), (2, 2)])


def test_forest_depends_on_seed_not_partitioning_or_unused_columns(spark, rows):
    expected = predictions(fit_forest(rows, SMALL_FOREST_SETTINGS), rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repartitioned_forest = fit_forest(
            rows.repartition(5).withColumn("drivage", F.lit(1)), SMALL_FOREST_SETTINGS
        )
    reseeded_forest = fit_forest(rows, ForestSettings(6, 3, seed=7))
    assert predictions(repartitioned_forest, rows) == pytest.approx(expected, rel=1e-14)
    assert predictions(reseeded_forest, rows) != pytest.approx(expected)


@pytest.mark.parametrize(
    "limits",
    [
        {(training, "MAX_TASK_CELLS"): 0, (joins, "BROADCAST_BYTES"): 1500},
        {
            (training, "MAX_TASK_CELLS"): 0,
            (growing, "DRAWS_PER_CHUNK"): 160,
            (growing_by_level, "MAX_HELD_SUMS"): 150,
            (growing_by_level, "SUMS_PER_BLOCK"): 1,
        },
        {(training, "ROWS_PER_TASK"): 40},
        {(growing, "TASK_BYTES"): 1, (growing, "DRAWS_PER_CHUNK"): 160},
        {(encoder, "MAX_LISTED_LEVELS"): 3},
    ],
    ids=[
        "too many cells",
        "too many sums",
        "hot cells",
        "little memory",
        "many levels",
    ],
)
def test_size_limit_fallbacks_produce_same_forest(rows, monkeypatch, limits):
    expected = predictions(fit_forest(rows, SMALL_FOREST_SETTINGS), rows)
    for (module, name), limit in limits.items():
        monkeypatch.setattr(module, name, limit)
    assert predictions(fit_forest(rows, SMALL_FOREST_SETTINGS), rows) == pytest.approx(
        expected, rel=1e-12
    )


def test_regional_forests_are_independent_and_match_across_training_strategies(
    rows, monkeypatch
):
    def fit_by_region(df):
        return TrainingSet.of(df).fit_per_level(SMALL_FOREST_SETTINGS, "region")

    null_region_df = rows.where("region IS NULL")
    expected = predictions(fit_by_region(rows), rows)
    perturbed_df = rows.withColumn("claimnb", F.expr("if(region IS NULL, claimnb, 3)"))
    null_region_predictions = predictions(
        fit_by_region(perturbed_df).for_level(None), null_region_df
    )
    assert null_region_predictions == pytest.approx(
        predictions(fit_by_region(rows), null_region_df)
    )
    max_cells_row = (
        TrainingSet.of(rows).cells.groupBy("region").count().agg(F.max("count")).first()
    )
    monkeypatch.setattr(training, "MAX_TASK_CELLS", max_cells_row[0] - 1)
    assert predictions(fit_by_region(rows), rows) == pytest.approx(expected, rel=1e-12)


def test_single_row_region_predicts_its_label(spark):
    df = make_policies_df(
        spark, [{"region": "R1", "claimnb": 2, "exposure": 0.5}, {}, {}]
    )
    forests = TrainingSet.of(df).fit_per_level(ForestSettings(30, 3), "region")
    assert list(predictions(forests, df)) == [4, 0, 0]
    assert forests.trees.count() == 60
    with pytest.raises(KeyError):
        forests.for_level("R2")


def test_out_of_fold_predictions_have_no_label_leakage(rows):
    def predict_first_fold(df):
        oof_df = validation.predict_out_of_fold(df, SMALL_FOREST_SETTINGS)
        return oof_df.where("fold = 0").select("row_no", "prediction")

    folds_df = with_folds(rows)
    perturbed_df = folds_df.withColumn("claimnb", F.expr("if(fold = 0, 5, claimnb)"))
    assert_same_rows(predict_first_fold(perturbed_df), predict_first_fold(folds_df))


def test_grid_search_matches_fitting_candidates_separately(rows):
    folds_df = with_folds(rows)
    search = tuning.run_grid_search(folds_df, tuning.Grid(depths=(1, 8), sizes=(3, 6)))

    oof_pdf = validation.predict_out_of_fold(folds_df, ForestSettings(3, 1)).toPandas()
    expected = [
        (
            fold,
            brute_force.r2(fold_pdf.claimnb / fold_pdf.exposure, fold_pdf.prediction),
        )
        for fold, fold_pdf in oof_pdf.groupby("fold")
    ]
    smallest_candidate_df = search.scores.where("max_depth = 1 AND n_trees = 3")
    assert_same_rows(smallest_candidate_df.select("fold", "fold_r2"), expected)
    best_settings = ForestSettings(search.best.n_trees, search.best.max_depth)
    refitted_forest = (
        TrainingSet.of(folds_df, part="fold")
        .fit_members(best_settings, [range(5)])
        .member(0)
    )
    assert best_settings.max_depth == 1
    assert predictions(search.best, rows) == pytest.approx(
        predictions(refitted_forest, rows)
    )


def test_grid_search_breaks_ties_by_lowest_depth_then_fewest_trees(spark):
    folds_df = with_folds(
        make_policies_df(spark, [{"area": area} for area in "AB" * 10])
    )
    search = tuning.run_grid_search(folds_df, tuning.Grid(depths=(4, 2), sizes=(5, 3)))
    assert (search.best.max_depth, search.best.n_trees) == (2, 3)
    assert tuning.DEFAULT_GRID.candidates[:4] == [
        (3, 100),
        (3, 200),
        (3, 300),
        (6, 100),
    ]


def test_folds_with_fewer_than_two_rows_have_no_score(spark):
    with pytest.raises(ValueError, match="at least two"):
        tuning.run_grid_search(with_folds(make_policies_df(spark, [{}] * 9)))
    scores = tuning.search_tree_depth(
        with_folds(make_policies_df(spark, [{}]))
    ).collect()
    assert len(scores) == 20
    assert all(
        math.isnan(row.fold_r2) and row.is_best == (row.max_depth == 3)
        for row in scores
    )


@pytest.mark.parametrize("merge_alike", [False, True])
def test_mllib_estimator_tuning_matches_builtin_search(rows, merge_alike):
    tune = partial(mllib.tune_estimator, merge_alike=merge_alike)
    tree = DecisionTreeRegressor()
    grid = ParamGridBuilder().addGrid(tree.maxDepth, [0, 1]).build()
    split_df = HoldoutSplit().mark_with_folds(rows)
    builtin_scores_df = tuning.search_tree_depth(
        split_df.where("NOT is_test"), depths=(0, 1)
    )

    result = tune(rows, build_vector_encoder(), tree, grid)

    expected = builtin_scores_df.select("max_depth", "mean_r2", "is_best").distinct()
    assert_same_rows(
        result.scores.select("candidate_no", "mean_r2", "is_best"), expected
    )
    scored_test_df = result.model.predict(split_df.where("is_test"), "zero")
    assert result.test_r2 == pytest.approx(
        validation.compute_weighted_r2(scored_test_df)["prediction"]
    )
    small_df = rows.where("row_no < -290")
    with pytest.raises(ValueError, match="at least two"):
        tune(small_df, build_vector_encoder(), LinearRegression(), [{}])


def test_poisson_factors_match_reference_with_distributed_hessian(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = make_policies_df(
        spark, [{"claimnb": 3}, {"area": "B", "claimnb": 1}, {"vehgas": None}]
    )
    expected = brute_force.fit_poisson_factors(df.toPandas())
    assert_same_rows(poisson.fit_poisson_factors(df), expected)


@pytest.mark.parametrize("years_per_row", [40, 4000])
def test_poisson_factors_converge_on_high_cardinality_nested_features(
    spark, years_per_row
):
    df = spark.range(50_000).selectExpr(
        "string(id % 5) AS area",
        "string(id % 5500) AS region",
        "string(id % 47) AS vehbrand",
        "string(id % 2) AS vehgas",
        f"{years_per_row}D AS exposure",
        "bigint(exposure * (1 + id % 5) * pmod(hash(id), 10) / 100) AS claimnb",
    )
    factors_pdf = poisson.fit_poisson_factors(df).toPandas()
    pdf = df.toPandas()
    factors = {
        name: group.set_index("level").factor
        for name, group in factors_pdf.groupby("feature")
    }
    rate = factors.pop("base").item() * np.prod(
        [pdf[n].map(factors[n]) for n in factors], axis=0
    )
    assert len(factors_pdf) == 5555
    # At the optimum, each level's summed claim residuals equal its coefficient (log factor).
    for name, level_factors in factors.items():
        residuals = (pdf.claimnb - rate * pdf.exposure).groupby(pdf[name]).sum()
        assert (residuals - np.log(level_factors)).abs().max() < 1e-5


def test_poisson_factors_handle_degenerate_portfolios(spark):
    assert poisson.fit_poisson_factors(
        make_policies_df(spark, [{}, {"area": "B"}])
    ).isEmpty()
    for records in (
        [{"claimnb": 3}, {}],
        [{"claimnb": 3, "exposure": 0.01}, {"area": "B"}],
    ):
        df = make_policies_df(spark, records)
        expected = brute_force.fit_poisson_factors(df.toPandas())
        assert_same_rows(poisson.fit_poisson_factors(df), expected)
