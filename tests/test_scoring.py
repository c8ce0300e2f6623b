from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from ratewood.models import cards, encoder, refresh
from ratewood.models import forest as forest_module
from ratewood.models.mllib import fit_boosted_trees
from ratewood.models.scoring import score_by_model, score_records
from ratewood.models.store import ModelFolder, ModelNotFoundError
from ratewood.models.training import ForestSettings, TrainingSet, fit_forest
from ratewood.operators import joins
from ratewood.operators.prepare import filter_usable_rows
from ratewood.plans.dataset import Dataset
from ratewood.schema import RateSpec
from ratewood.workspace import create_local_df
from tests.support import assert_same_rows, get_physical_plan, make_policies_df


@pytest.fixture
def data(spark, odd_data):
    return Dataset(spark, odd_data)


@pytest.fixture
def models(spark, tmp_path):
    return ModelFolder(spark, str(tmp_path))


def predictions(forest, dataset):
    return (
        forest.predict(dataset.policies(), "zero")
        .select("row_no", "prediction")
        .collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_tree_traversal_matches_rate_card_lookup(data, monkeypatch, broadcast_bytes):
    expected = predictions(data.model_in_service(), data)
    levels = data.model_in_service().encoder.levels
    ddl = ", ".join(f"{name} string" for name in levels)
    cells_df = create_local_df(data.spark, product(*levels.values()), ddl)
    rate_card_rows = data.model_in_service().predict(cells_df).collect()
    monkeypatch.setattr(cards, "MAX_CARD_CELLS", 0)
    monkeypatch.setattr(forest_module, "CELLS_PER_SLICE", 50)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert_same_rows(predictions(data.model_in_service(), data), expected)
    assert_same_rows(data.model_in_service().predict(cells_df), rate_card_rows)


def test_rate_card_scoring_prunes_columns_without_shuffle_or_python_udf(data):
    scored_df = data.model_in_service().pinned().predict(data.policies(), "null")
    plan = get_physical_plan(scored_df.select("prediction"))
    assert "Exchange hashpartitioning" not in plan
    assert "Arrow" not in plan and "Python" not in plan
    assert "struct<area:string,vehbrand:string,vehgas:string,region:string>" in plan


def test_models_share_one_join_when_tariffs_fit_broadcast_limit(data, monkeypatch):
    def score_requests():
        scored_df = score_by_model(data.requests(), data.models.load_all())
        return scored_df.select("request_id", "status", "prediction")

    expected = score_requests().collect()
    assert get_physical_plan(score_requests()).count("BroadcastHashJoin") == 1
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", data.models.load("freq_v2").tariff_bytes
    )
    assert get_physical_plan(score_requests()).count("BroadcastHashJoin") == 3
    assert_same_rows(score_requests(), expected)


def test_unseen_level_raises_by_default(spark, data):
    forest = data.model_in_service()
    df = make_policies_df(spark, [{"area": "Z"}])
    with pytest.raises(Exception, match="unseen level of area: Z"):
        forest.predict(df).collect()
    assert forest.predict(df, "null").first().prediction is None
    assert forest.predict(df, "zero").first().prediction > 0


def test_score_records_requires_only_model_features(data):
    record = {"Area": "A", "VehBrand": "B1", "VehGas": "Diesel", "Region": "R11"}
    records = [
        record,
        record | {"DrivAge": "old"},
        record | {"VehGas": 1},
        {"Area": "Z"},
    ]
    results = sorted(score_records(records, data.model_in_service()).collect())
    assert [(result.status, result.bad_field) for result in results] == [
        ("ok", None),
        ("ok", None),
        ("unseen_level", "VehGas"),
        ("missing_field", "VehBrand"),
    ]
    assert results[0].prediction == results[1].prediction


def test_save_fully_overwrites_existing_model(data, models):
    models.save("m", data.model_in_service())
    smaller_forest = data.models.load("freq_v2")
    models.save("m", smaller_forest, saved_at=datetime(2025, 5, 1))
    assert models.load("m").trees.count() == smaller_forest.n_trees
    assert_same_rows(
        predictions(models.load("m"), data), predictions(smaller_forest, data)
    )
    assert models.saved_times() == {"m": datetime(2025, 5, 1)}


def test_failed_save_preserves_previous_model(data, models):
    forest = data.model_in_service()
    failing_col = F.raise_error(F.lit("stop")) + 1
    broken_forest = replace(
        forest, trees=forest.trees.withColumn("tree_no", failing_col)
    )
    models.save("old", forest)
    for name in ("old", "new"):
        with pytest.raises(Exception, match="stop"):
            models.save(name, broken_forest)
    assert list(models.load_all()) == ["old"]
    assert_same_rows(predictions(models.load("old"), data), predictions(forest, data))


@pytest.mark.parametrize("name", ["absent", "FREQ_V3", "../up", ""])
def test_loading_missing_model_raises(data, models, name):
    for store in (models, data.models):
        with pytest.raises(ModelNotFoundError):
            store.load(name)


def test_numeric_and_regional_forests_round_trip(data, models, monkeypatch):
    monkeypatch.setattr(encoder, "MAX_LISTED_LEVELS", 3)
    settings = ForestSettings(4, 2)
    numeric_forest = fit_forest(
        data.policies(), settings, RateSpec(numeric=("density",))
    )
    regional_forest = TrainingSet.of(data.policies()).fit_per_level(settings, "region")
    for forest in (numeric_forest, regional_forest):
        models.save("m", forest)
        assert_same_rows(predictions(models.load("m"), data), predictions(forest, data))
    assert models.load("m").for_level("R82").trees.count() == 4


def test_boosted_trees_round_trip_and_are_deterministic(data, models):
    def predict_rates(model):
        return model.predict(data.policies(), "zero").select("row_no", "prediction")

    models.save("m", fit_boosted_trees(data.policies(), n_trees=3))
    refitted_model = fit_boosted_trees(data.policies().repartition(5), n_trees=3)
    assert_same_rows(predict_rates(models.load("m")), predict_rates(refitted_model))
    assert predict_rates(refitted_model).filter("prediction < 0").isEmpty()


def test_refreshed_leaf_rates_reproduce_total_observed_claims(data):
    forest = data.model_in_service()
    leaf_rates = refresh.compute_leaf_rates(data.policies(), forest)
    refreshed_forest = refresh.with_leaf_rates(forest, leaf_rates)
    scored_df = refreshed_forest.predict(
        filter_usable_rows(data.policies()), "null"
    ).dropna(subset="prediction")
    expected, actual = scored_df.selectExpr(
        "sum(prediction * exposure)", "sum(claimnb)"
    ).first()
    assert expected == pytest.approx(actual)
