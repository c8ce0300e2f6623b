"""Check every query that has a SQL equivalent against the result of that SQL in DuckDB."""

import re

import pytest

from ratewood.plans import (
    evaluation,
    evaluation_sql,
    insight,
    insight_sql,
    loading,
    loading_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    loading.csv_scan: loading_sql.INFERRED_COLUMN_TYPES,
    loading.csv_rejected_lines: loading_sql.REJECTED_LINES,
    loading.ingest_if_absent: loading_sql.INGESTED_POLICIES,
    loading.ingest_inferred_schema: loading_sql.INFERRED_VALUES,
    loading.delivery_diff: loading_sql.DELIVERY_CHANGES,
    loading.records_source: loading_sql.TYPED_RECORDS,
    loading.table_write: loading_sql.WRITE_ATTEMPTS,
    loading.table_scan: loading_sql.DATABASE_POLICIES,
    loading.preview_rows: loading_sql.FIRST_POLICIES,
    loading.upsert_policies: loading_sql.MERGED_POLICIES,
    profiling.validate_policies: profiling_sql.BROKEN_RULES,
    profiling.repeated_policy_keys: profiling_sql.REPEATED_KEYS,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.rating_cell_rates: profiling_sql.CELL_RATES,
    profiling.credibility_rates: profiling_sql.CREDIBILITY_RATES,
    profiling.one_way_frequency: profiling_sql.ONE_WAY_FREQUENCY,
    profiling.numeric_band_frequency: profiling_sql.BAND_FREQUENCY,
    profiling.split_gains: profiling_sql.SPLIT_GAINS,
    profiling.frequency_as_of_month: profiling_sql.FREQUENCY_BY_MONTH,
    preparation.prepare_data: preparation_sql.LABELLED_POLICIES,
    preparation.select_features_label_weight: preparation_sql.MODELLING_FRAME,
    preparation.row_index: preparation_sql.ROW_INDEX,
    preparation.assign_folds: preparation_sql.FOLD_ASSIGNMENT,
    preparation.fold_confined_levels: preparation_sql.FOLD_CONFINED_LEVELS,
    preparation.fit_categories: preparation_sql.FITTED_VOCABULARY,
    preparation.one_hot_encode: preparation_sql.REQUEST_SLOTS,
    preparation.assemble_features: preparation_sql.VECTOR_ENTRIES,
    preparation.dummy_encode: preparation_sql.TRUE_DUMMIES,
    training.refresh_leaf_rates: training_sql.REFRESHED_LEAF_RATES,
    evaluation.r2_score: evaluation_sql.R2_BY_FOLD,
    evaluation.weighted_r2_score: evaluation_sql.WEIGHTED_R2,
    evaluation.poisson_deviance: evaluation_sql.POISSON_DEVIANCE,
    evaluation.gini_index: evaluation_sql.GINI_INDEX,
    evaluation.forest_size_curve: evaluation_sql.FOREST_SIZE_CURVE,
    evaluation.actual_vs_expected: evaluation_sql.ACTUAL_VS_EXPECTED,
    evaluation.lift_table: evaluation_sql.LIFT_TABLE,
    evaluation.claim_count_fit: evaluation_sql.CLAIM_COUNT_FIT,
    evaluation.compare_model_versions: evaluation_sql.VERSION_COMPARISON,
    scoring.score_table: scoring_sql.SCORED_POLICIES,
    scoring.score_by_named_model: scoring_sql.ANSWERS_BY_NAMED_MODEL,
    scoring.score_unseen_as_zero: scoring_sql.LENIENT_ANSWERS,
    scoring.score_records: scoring_sql.RECORD_ANSWERS,
    scoring.rescore_updated_policies: scoring_sql.RESCORED_POLICIES,
    scoring.refresh_scored_portfolio: scoring_sql.REFRESHED_PORTFOLIO,
    scoring.prediction_spread: scoring_sql.PREDICTION_SPREAD,
    scoring.top_risk_policies: scoring_sql.TOP_RISKS,
    insight.explain_predictions: insight_sql.SHAPLEY_EFFECTS,
    insight.partial_dependence: insight_sql.PARTIAL_DEPENDENCE,
    insight.feature_interactions: insight_sql.FEATURE_INTERACTIONS,
    insight.permutation_importance: insight_sql.PERMUTATION_IMPORTANCE,
    insight.unseen_levels: insight_sql.UNSEEN_LEVELS,
    insight.request_drift: insight_sql.REQUEST_DRIFT,
    streams.score_stream: streams_sql.STREAMED_ANSWERS,
    streams.stream_score_latest_model: streams_sql.ANSWERS_BY_LATEST_MODEL,
    streams.stream_scoring_monitor: streams_sql.DAILY_SCORING_FIGURES,
    streams.stream_cell_rates: streams_sql.CURRENT_CELL_RATES,
}


@pytest.mark.parametrize("tables", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
