import math
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from ratewood.operators.prepare import conform_to_schema, validate_rows, with_rate
from ratewood.operators.scores import r2
from ratewood.schema import RateSpec
from ratewood.workspace import create_local_df
from tests.support import make_policies_df


def test_columns_are_matched_by_name_and_cast(spark):
    source_df = spark.sql(
        "SELECT 'x' AS extra, 7 AS SHARE, '1e+05' AS Id, 3.0D AS n, "
        "TIMESTAMP'2025-04-06 00:30:00Z' AS at"
    )
    schema = StructType.fromDDL("id bigint, n bigint, share double, at timestamp_ntz")
    conformed_df = conform_to_schema(source_df, schema)
    assert conformed_df.schema.simpleString() == schema.simpleString()
    assert conformed_df.first() == (100_000, 3, 7.0, datetime(2025, 4, 6, 0, 30))


@pytest.mark.parametrize("value", ["1.5D", "'abc'", "1e30", "double('nan')"])
def test_invalid_cast_raises_with_column_name(spark, value):
    conformed_df = conform_to_schema(
        spark.sql(f"SELECT {value} AS claimnb"), StructType.fromDDL("claimnb long")
    )
    with pytest.raises(Exception, match="column claimnb must be bigint"):
        conformed_df.collect()


def test_rate_is_null_for_zero_null_or_non_finite_exposure(spark):
    exposures = [0.25, -0.5, 0.0, None, math.nan, math.inf]
    rates_df = with_rate(
        make_policies_df(spark, [{"claimnb": 1, "exposure": e} for e in exposures])
    )
    assert [row.claim_freq for row in rates_df.collect()] == [
        4,
        -2,
        None,
        None,
        None,
        None,
    ]


def test_invalid_rows_are_counted_or_raise_in_strict_mode(spark, caplog):
    invalid_rows = [
        {"claimnb": -1},
        {"claimnb": None},
        {"exposure": 0.0},
        {"exposure": math.nan},
    ]
    df = make_policies_df(spark, [{}, *invalid_rows])
    assert validate_rows(df)[1:] == (1, 4)
    assert "4 of 5 rows are unusable" in caplog.text
    with pytest.raises(ValueError, match="4 of 5"):
        validate_rows(df, strict=True)


@pytest.mark.parametrize(
    "names", [{"key": "a b"}, {"numeric": ("exposure",)}, {"categorical": ()}]
)
def test_invalid_rate_spec_raises(names):
    with pytest.raises(ValueError):
        RateSpec(**names)


@pytest.mark.parametrize(
    ("rows", "weighted", "plain"),
    [
        (
            [(0, 0.5, 1), (2, 1.5, 0.5), (4, 3, 0.25), (0, 1, 0.25), (9, None, 1)],
            0.78125,
            17 / 22,
        ),
        ([(1e8 + i, 1e8 + i + 0.5, 2) for i in range(4)], 0.8, 0.8),
        ([(1, 1, 1), (1 + 2**-52, 1, 3)], -3, -1),
        ([(0.1, 0.1, 1), (0.1, 0.1, 3)], 1, 1),
        ([(2, 2, 1), (2, 2.1, 3)], 0, 0),
        ([(2, 2, 1)], math.nan, math.nan),
        ([], math.nan, math.nan),
    ],
)
def test_r2(spark, rows, weighted, plain):
    df = create_local_df(spark, rows, "label double, prediction double, weight double")
    scores = r2(df, weight="weight"), r2(df)
    assert list(scores) == pytest.approx([weighted, plain], nan_ok=True)
