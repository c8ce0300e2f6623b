import pytest

from ratewood.models import encoder as encoder_module
from ratewood.models.dummies import Dummies, read_dummies
from ratewood.models.encoder import UNSEEN_SLOT, Encoder
from ratewood.models.training import ForestSettings, fit_forest
from ratewood.models.vectors import (
    assemble_vectors,
    build_vector_encoder,
    get_encoder_levels,
)
from ratewood.operators import joins
from ratewood.operators.prepare import MissingColumnError
from ratewood.schema import RateSpec
from tests.support import make_policies_df

FEATURES = ("area", "vehbrand")
TRAINING_ROWS = [
    {"area": None, "vehbrand": "B2"},
    {"area": "", "vehbrand": "B10"},
    {"area": "a", "vehbrand": "b2"},
    {"area": "A", "vehbrand": "B1"},
]
SORTED_LEVELS = [["", "A", "a", None], ["B1", "B10", "B2", "b2"]]


@pytest.fixture(params=["listed", "broadcast", "shuffled"])
def encoder(request, spark, monkeypatch):
    if request.param != "listed":
        monkeypatch.setattr(encoder_module, "MAX_LISTED_LEVELS", 2)
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    return Encoder.fit(make_policies_df(spark, TRAINING_ROWS), FEATURES)


def test_levels_are_indexed_in_code_point_order_with_null_last(spark, encoder):
    df = make_policies_df(spark, [*TRAINING_ROWS, {"area": "A ", "vehbrand": None}])
    slots_df = encoder.encode(df).orderBy("row_no").select(*encoder.slot_columns)
    assert slots_df.collect() == [
        (3, 6),
        (0, 5),
        (2, 7),
        (1, 4),
        (UNSEEN_SLOT, UNSEEN_SLOT),
    ]
    assert encoder.width == 8


def test_strict_encoding_error_reports_unseen_level(spark, encoder):
    assert encoder.one_hot(
        make_policies_df(spark, TRAINING_ROWS), strict=True
    ).collect()
    with pytest.raises(Exception, match="unseen level of vehbrand: B3"):
        encoder.one_hot(
            make_policies_df(spark, [{"vehbrand": "B3"}]), strict=True
        ).collect()
    with pytest.raises(MissingColumnError, match="area"):
        encoder.encode(make_policies_df(spark, TRAINING_ROWS).drop("area"))


def test_numeric_features_are_binned_by_split_thresholds_with_nulls_in_lowest_bin(
    spark,
):
    spec = RateSpec(categorical=("area",), numeric=("vehage", "drivage"))
    train_df = make_policies_df(
        spark, [{"vehage": age, "claimnb": age // 4} for age in (1, 2, 5, 9)]
    )
    encoder = fit_forest(train_df, ForestSettings.single_tree(3), spec).encoder
    df = make_policies_df(spark, [{"vehage": age} for age in (None, 4, 5, 99)])
    assert encoder.bin_edges == {"vehage": [5, 9], "drivage": []}
    slots_df = encoder.encode(df).select(*encoder.slot_columns)
    assert slots_df.collect() == [(0, 1, 4), (0, 1, 4), (0, 2, 4), (0, 3, 4)]


def test_vectors_match_encoder_slots_and_include_only_requested_numeric_features(spark):
    df = make_policies_df(spark, TRAINING_ROWS)
    spec = RateSpec(categorical=FEATURES)
    vector_encoder = build_vector_encoder(spec).fit(df)
    unseen_row = vector_encoder.transform(
        make_policies_df(spark, [{"area": "Z"}])
    ).first()
    row_with_age = assemble_vectors(
        df, RateSpec(categorical=FEATURES, numeric=("drivage",))
    ).first()
    assert get_encoder_levels(vector_encoder) == SORTED_LEVELS
    assert list(unseen_row.features) == [0, 0, 0, 0, 1, 0, 0, 0]
    assert list(row_with_age.features) == [0, 0, 0, 1, 0, 0, 1, 0, 40]


def test_stored_dummies_separate_levels_that_differ_only_in_case(spark, tmp_path):
    df = make_policies_df(spark, TRAINING_ROWS).select("row_no", "vehage", *FEATURES)
    Dummies.fit(df, FEATURES).write(df, str(tmp_path))
    first_df, second_df = read_dummies(spark, str(tmp_path))
    assert first_df.columns == "row_no vehage area_A vehbrand_B10 vehbrand_B2".split()
    assert second_df.columns == "row_no area_a vehbrand_b2".split()
    assert sorted(first_df.join(second_df, "row_no").collect()) == [
        (0, 2, False, False, True, False, False),
        (1, 2, False, True, False, False, False),
        (2, 2, False, False, False, True, True),
        (3, 2, True, False, False, False, False),
    ]


@pytest.mark.parametrize("n_levels", [1, 10_002])
def test_dummy_encoding_supports_any_cardinality(spark, tmp_path, n_levels):
    df = spark.range(n_levels).selectExpr("id AS row_no", "lpad(id, 5, '0') AS area")
    dummies = Dummies.fit(df, ["area"])
    last_index = n_levels - 1
    dummies.write(df.filter(f"row_no = {last_index}").coalesce(1), str(tmp_path))
    expected = [
        (i, f"area_{i:05d}" if i else None, last_index) for i in range(n_levels)
    ]
    assert sorted(dummies.true_names(df).collect()) == expected
    flags = [
        flag
        for group_df in read_dummies(spark, str(tmp_path))
        for flag in group_df.first()[1:]
    ]
    assert flags == [i == last_index for i in range(1, n_levels)]
