"""Table schemas and the column specification for rate models."""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


POLICY_SCHEMA = StructType(
    _fields(
        idpol=LongType(),
        claimnb=LongType(),
        exposure=DoubleType(),
        area=StringType(),
        vehpower=LongType(),
        vehage=LongType(),
        drivage=LongType(),
        bonusmalus=LongType(),
        vehbrand=StringType(),
        vehgas=StringType(),
        density=DoubleType(),
        region=StringType(),
    )
)
POLICY_COLUMNS = tuple(POLICY_SCHEMA.names)
CATEGORICAL_FEATURES = ("area", "vehbrand", "vehgas", "region")
NUMERIC_FEATURES = ("vehpower", "vehage", "drivage", "bonusmalus", "density")

# Request record keys as sent by callers. Each maps to the column with the lowercased name.
RECORD_KEYS = (
    "VehPower",
    "VehAge",
    "DrivAge",
    "BonusMalus",
    "Exposure",
    "Area",
    "VehBrand",
    "VehGas",
    "Region",
)
RECORD_SCHEMA = StructType([POLICY_SCHEMA[key.lower()] for key in RECORD_KEYS])

STORED_POLICY_SCHEMA = StructType(_fields(row_no=LongType()) + POLICY_SCHEMA.fields)
CSV_LINE_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line=StringType())
)
MESSAGE_SCHEMA = StructType(_fields(message_id=LongType(), payload=StringType()))

# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
UPDATE_SCHEMA = StructType(
    _fields(update_id=LongType(), updated_at=TimestampNTZType()) + POLICY_SCHEMA.fields
)
REQUEST_SCHEMA = StructType(
    _fields(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        model_name=StringType(),
    )
    + RECORD_SCHEMA.fields
)


@dataclass(frozen=True)
class RateSpec:
    """Column specification for a rate model whose label is ``claims / exposure``.

    Attributes:
        key: Unique, non-null integer column that determines fold order and the random holdout.
        claims: Event count column.
        exposure: Time-at-risk column, also used as the sample weight.
        categorical: Features to one-hot encode.
        numeric: Features to split by threshold. The default model uses none.
        max_bins: Number of quantile bins for numeric features. If set, splits are considered only
            at bin boundaries instead of at every value.
        weighted: If false, all rows have equal weight in training, regardless of exposure.
    """

    key: str = "row_no"
    claims: str = "claimnb"
    exposure: str = "exposure"
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    numeric: tuple[str, ...] = ()
    max_bins: int | None = None
    weighted: bool = True

    def __post_init__(self) -> None:
        column_names = (self.key, self.claims, self.exposure, *self.features)
        for name in column_names:
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                raise ValueError(f"column name {name!r} is not a plain identifier")
        if len({name.lower() for name in column_names}) < len(column_names):
            raise ValueError("a column can play only one role")
        if not self.features:
            raise ValueError("at least one feature is needed")
        if self.max_bins is not None and self.max_bins < 2:
            raise ValueError("a split needs at least two bins")

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)


MOTOR_SPEC = RateSpec()
DEFAULT_SEED = 42
