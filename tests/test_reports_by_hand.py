"""Check each report against hand-computed values for a four-policy portfolio.

====  =======  ======  ========  =====  ===============  ===============
area  fuel     claims  exposure  label  rate by freq_v3  rate by freq_v2
====  =======  ======  ========  =====  ===============  ===============
A     Diesel   0       1         0      1                1
A     Regular  2       1         2      1                1
B     Diesel   1       1         1      1                1
B     Regular  8       2         4      5                1
====  =======  ======  ========  =====  ===============  ===============

The weighted mean label is 2.2, and the weighted total sum of squares is 12.8.
"""

from datetime import date, datetime
from math import exp, log, sqrt

import pytest

from ratewood.analysis import evaluation as scores
from ratewood.analysis import explanation, portfolio, uncertainty
from ratewood.models.encoder import Encoder
from ratewood.models.forest import TREE_DDL, Forest
from ratewood.plans import evaluation, insight, profiling, scoring
from ratewood.schema import REQUEST_SCHEMA, UPDATE_SCHEMA
from ratewood.workspace import create_local_df
from tests.support import assert_same_rows, make_policies_df, make_df

MARCH = date(2025, 3, 1)
MOMENT = datetime(2025, 3, 1, 12)
POLICIES = [("A", "Diesel", 0, 1.0), ("A", "Regular", 2, 1.0), ("B", "Diesel", 1, 1.0)]
POLICIES += [("B", "Regular", 8, 2.0)]

DEVIANCE = 2 * (1 + (2 * log(2) - 1) + (8 * log(0.8) + 2)) / 5
NULL_DEVIANCE = 2 * (2 * log(2 / 2.2) + log(1 / 2.2) + 8 * log(8 / 4.4)) / 5
CELL_VARIANCE = (12.8 - 3 * 2.2) / (5 - 7 / 5)
CREDIBILITY = 2 / (2 + 2.2 / CELL_VARIANCE)
AREA_DRIFT = 2 * (0.5 - 1e-4) * log(0.5 / 1e-4)

IN_SERVICE = "model_name = 'freq_v3'"
AREA = "feature = 'area'"
LAST_CELL = "exposure = 2"

# Maps each query to a filter predicate and the rows expected after filtering.
CASES = {
    evaluation.weighted_r2_score: (IN_SERVICE, [("freq_v3", 4, 5.0, 1 - 4 / 12.8)]),
    evaluation.poisson_deviance: (
        IN_SERVICE,
        [("freq_v3", 4, DEVIANCE, NULL_DEVIANCE, 1 - DEVIANCE / NULL_DEVIANCE)],
    ),
    evaluation.gini_index: (
        "true",
        [("freq_v2", 4, 0.0, 22 / 55), ("freq_v3", 4, 18 / 55, 0.4)],
    ),
    evaluation.lift_table: (
        "true",
        [(1, 3, 3.0, 3, 1.0, 1.0), (7, 1, 2.0, 8, 4.0, 5.0)],
    ),
    evaluation.actual_vs_expected: (
        AREA,
        [("area", "A", 2, 2.0, 2, 2.0, 1.0), ("area", "B", 2, 3.0, 9, 11.0, 9 / 11)],
    ),
    evaluation.compare_model_versions: (
        "true",
        [(10, 3, 3.0, 3, 3.0, 3.0), (20, 1, 2.0, 8, 2.0, 10.0)],
    ),
    evaluation.forest_size_curve: (IN_SERVICE, [("freq_v3", 100, 3, 1 - 4 / 12.8)]),
    evaluation.claim_count_fit: (
        "n_claims < 2",
        [(0, 1, 3 * exp(-1) + exp(-10)), (1, 1, 3 * exp(-1) + 10 * exp(-10))],
    ),
    insight.partial_dependence: (
        AREA,
        [("area", "A", 1.0, 5 / 13), ("area", "B", 3.4, 17 / 13)],
    ),
    insight.explain_predictions: ("true", [(1, 2.0, 1.5, 0.0, 1.5, 0.0, 5.0)]),
    insight.permutation_importance: (AREA, [("area", 1 - 4 / 12.8, (16 - 4) / 12.8)]),
    insight.feature_interactions: (
        f"{AREA} AND other_feature = 'vehgas'",
        [("area", "vehgas", 3.84, 0.9216 / 3.84)],
    ),
    insight.unseen_levels: (IN_SERVICE, [("freq_v3", "area", "Z", 1, MARCH, MARCH)]),
    insight.request_drift: (AREA, [(MARCH, "area", 2, 1, AREA_DRIFT)]),
    profiling.rating_cell_rates: (
        LAST_CELL,
        [("B", "B1", "Regular", "R11", 1, 8, 2.0, 4.0)],
    ),
    profiling.credibility_rates: (
        LAST_CELL,
        [
            (
                "B",
                "B1",
                "Regular",
                "R11",
                1,
                8,
                2.0,
                4.0,
                CREDIBILITY,
                2.2 + 1.8 * CREDIBILITY,
            )
        ],
    ),
    profiling.one_way_frequency: (
        "level = 'B'",
        [("area", "B", 2, 9, 3.0, 3.0, 3 / 2.2)],
    ),
    profiling.split_gains: ("level = 'B'", [("area", "B", 3.0, 1.0, 3 * 2 / 5 * 2**2)]),
    profiling.numeric_band_frequency: (
        "feature = 'vehage'",
        [
            ("vehage", 1, 0.0, 0.0, 2, 2, 2.0, 1.0),
            ("vehage", 6, 1.0, 1.0, 2, 9, 3.0, 3.0),
        ],
    ),
    profiling.column_profile: (
        "column_name = 'claimnb'",
        [("claimnb", 0, 4, 0.0, 8.0, 2.75, sqrt(38.75 / 3))],
    ),
    profiling.repeated_policy_keys: ("true", [(0, 2, 2, 0, 3)]),
    profiling.validate_policies: ("n_failed > 0", [("idpol_repeated", 2, 4, 0)]),
    profiling.frequency_as_of_month: ("true", [(MARCH, 3, 16, 4.0, 4.0)]),
    scoring.prediction_spread: ("true", [(1, 5.0, 1.0, 4.0, 6.0)]),
    scoring.top_risk_policies: (
        "risk_rank < 3",
        [("R11", 1, 3, 0, 10.0), ("R11", 2, 0, 0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def build_nodes(high_rate):
        leaves = [(-1, -1, -1, rate) for rate in (1.0, 1.0, high_rate)]
        return [(1, 2, 1, 2.0), (4, 3, 4, 3.0), *leaves]

    columns = "area", "vehgas", "claimnb", "exposure", "idpol", "vehage"
    policies = [
        dict(zip(columns, (*row, i % 3, i // 2))) for i, row in enumerate(POLICIES)
    ]
    base_request = {"vehgas": "Regular", "requested_at": MOMENT, "received_at": MOMENT}
    requests = [base_request | {"request_id": i, "area": "ZB"[i]} for i in (0, 1, 1)]
    update = {"update_id": 1, "updated_at": MOMENT, "idpol": 1, "claimnb": 7}
    levels = {"area": ["A", "B"], "vehbrand": ["B1"], "vehgas": ["Diesel", "Regular"]}
    levels["region"] = ["R11"]
    levels_ddl = ", ".join(f"{name}_levels array<string>" for name in levels)
    trees = [("freq_v3", i, build_nodes(4.0 + i % 2 * 2)) for i in range(100)]
    tables = {
        "policies": make_policies_df(spark, policies),
        "scoring_requests": make_df(spark, REQUEST_SCHEMA, requests),
        "policy_updates": make_df(spark, UPDATE_SCHEMA, [update]),
        "saved_models": create_local_df(
            spark,
            [
                (f"freq_v{v}", MOMENT, n, 3, *levels.values())
                for v, n in ((2, 1), (3, 100))
            ],
            f"model_name string, saved_at timestamp_ntz, n_trees int, max_depth int, {levels_ddl}",
        ),
        "model_trees": create_local_df(
            spark,
            [("freq_v2", 0, build_nodes(1.0)), *trees],
            "model_name string, tree_no int, "
            "nodes array<struct<slot: int, off_child: int, on_child: int, rate: double>>",
        ),
    }
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_report_matches_hand_computed_values(spark, folder, query):
    predicate, expected = CASES[query]
    assert_same_rows(query(spark, folder).filter(predicate), expected)


def make_stump_forest(spark, levels, slot, off_rate, on_rate):
    tree = 0, [slot, -1, -1], [1, -1, -1], [2, -1, -1], [0.0, off_rate, on_rate]
    return Forest(
        Encoder.of_levels(spark, levels), create_local_df(spark, [tree], TREE_DDL), 1, 1
    )


def test_metrics_are_numerically_stable_for_nearly_equal_labels(spark):
    records = [{"area": "AABB"[i], "claimnb": 10**8 + i} for i in range(4)]
    df = make_policies_df(spark, [*records, {"area": "Z"}] * 5)
    model = make_stump_forest(spark, {"area": ["A", "B"]}, 1, 1e8 + 0.5, 1e8 + 2.5)
    assert_same_rows(scores.weighted_r2(df, {"m": model}), [("m", 20, 20.0, 0.8)])
    assert_same_rows(
        scores.compute_r2_by_fold(df, {"m": model}),
        [("m", i, 4, 0.8) for i in range(5)],
    )
    assert_same_rows(
        explanation.compute_permutation_importance(df, model), [("area", 0.8, 1.6)]
    )
    estimate = uncertainty.bootstrap_r2_standard_error(df, {"m": model}).first()
    assert estimate.weighted_r2 == pytest.approx(0.8) and 0 < estimate.std_error < 0.5


def test_split_gains_keep_precision_with_huge_exposure(spark):
    df = make_policies_df(
        spark, [{"exposure": 1e17}, {"area": "B", "claimnb": 1, "exposure": 0.5}]
    )
    expected = [("area", "A", 0.0, 2.0, 2.0), ("area", "B", 2.0, 0.0, 2.0)]
    assert_same_rows(portfolio.compute_split_gains(df), expected)


def test_explanations_score_only_cells_reachable_by_feature_swaps(spark, monkeypatch):
    """The vocabulary has 5,000,000 level combinations, but only three occur in the portfolio."""
    levels = {"vehbrand": [*map(str, range(1000))], "region": [*map(str, range(5000))]}
    model = make_stump_forest(spark, levels, 0, 1.0, 4.0)
    scored_counts = []
    predict = Forest.predict_encoded
    df = make_policies_df(
        spark,
        [
            {"vehbrand": level, "region": level, "claimnb": int(level)}
            for level in "012"
        ],
    )

    def count_and_predict(forest, cells):
        scored_counts.append(cells.count())
        return predict(forest, cells)

    monkeypatch.setattr(Forest, "predict_encoded", count_and_predict)
    shapley_df = explanation.compute_shapley_values(df, df, model)
    dependence_df = explanation.compute_partial_dependence(df, model)
    explanation.compute_permutation_importance(df, model)
    explanation.compute_interaction_strength(df, model)

    assert scored_counts == [3 + 9 + 9 + 3, 3 + 3 * 6000, 3 + 9 + 9, 9 + 9 + 3]
    assert_same_rows(
        shapley_df.select("row_no", "vehbrand_effect"), [(0, 2.0), (1, -1.0), (2, -1.0)]
    )
    counts_by_mean_df = dependence_df.groupBy("mean_prediction").count()
    assert_same_rows(counts_by_mean_df, [(4.0, 1), (1.0, 999), (2.0, 5000)])
