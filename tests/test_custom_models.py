"""Tests that user-supplied MLlib stages can be fitted, saved and served like a forest model."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression

from ratewood.jobs import score
from ratewood.models.custom import fit_custom_model
from ratewood.models.scoring import score_records
from ratewood.models.store import ModelFolder
from ratewood.models.vectors import build_mean_imputer
from ratewood.plans import training
from ratewood.plans.dataset import Dataset
from ratewood.schema import CATEGORICAL_FEATURES, RateSpec
from ratewood.sources.tables import read_table, write_table
from ratewood.streaming.scoring import serve_model
from tests import brute_force
from tests.support import assert_same_rows, run_sql, load_usable_policies


@pytest.mark.parametrize("tables", ["odd_data", "large_data"])
def test_reloaded_models_score_every_request(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    categorical_cols = list(CATEGORICAL_FEATURES)
    policies = load_usable_policies(data_dir)
    requests = run_sql(
        "SELECT DISTINCT * FROM scoring_requests ORDER BY request_id", data_dir
    ).df()

    predictions = (
        training.score_custom_models(spark, data_dir).orderBy("request_id").toPandas()
    )

    assert list(predictions.request_id) == list(requests.request_id)
    for name, weights in ("weighted", policies.exposure), (
        "unweighted",
        np.ones(len(policies)),
    ):
        expected_rates = brute_force.fit_predict_poisson_rates(
            policies, requests, training.REQUEST_NUMERIC_FEATURES, weights
        )
        assert predictions[f"{name}_prediction"].to_numpy() == pytest.approx(
            expected_rates, rel=1e-8
        )
    has_known_levels = np.all(
        [requests[name].isin(set(policies[name])) for name in categorical_cols], axis=0
    )
    assert (predictions.boosted_prediction.notna() == has_known_levels).all()
    rate_lookup = (
        requests[categorical_cols]
        .assign(rate=predictions.boosted_prediction)[has_known_levels]
        .drop_duplicates()
    )
    scored_policies = policies.merge(
        rate_lookup, on=categorical_cols, validate="many_to_one"
    )
    assert (
        brute_force.r2(
            scored_policies.label, scored_policies.rate, scored_policies.exposure
        )
        > 0
    )


def test_regressor_without_weight_col_works_with_all_entry_points(
    spark, odd_data, tmp_path
):
    dataset = Dataset(spark, odd_data)
    model_store = ModelFolder(spark, str(tmp_path / "models"))
    spec = RateSpec(categorical=(), numeric=("vehage",))
    regressor = Pipeline(stages=[LinearRegression()])
    assert not regressor.hasParam("weightCol")
    model = fit_custom_model(
        dataset.policies(), [build_mean_imputer(spec.numeric)], regressor, spec
    )
    model_store.save("own", model)
    input_path = str(tmp_path / "narrow")
    output_path = str(tmp_path / "output")
    write_table(
        dataset.requests().select("request_id", "vehage").distinct(), input_path
    )
    expected = model.predict(read_table(spark, input_path)).collect()

    serve_model(spark, model_store, "own", input_path, output_path).awaitTermination()
    result_dfs = [
        read_table(spark, output_path),
        score.score_table(spark, model_store, "own", input_path, output_path).rows,
        score.score_requests(spark, model_store, input_path, output_path, "own").rows,
    ]

    for result_df in result_dfs:
        assert_same_rows(
            result_df.select("request_id", "prediction"), [row[::2] for row in expected]
        )
    (scored_row,) = score_records(
        [{"VehAge": expected[0].vehage}], model_store.load("own")
    ).collect()
    assert scored_row.prediction == expected[0].prediction
    assert model_store.load_all()["own"].identity == model.identity
