"""Schema enforcement, validation and preparation of training data."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ratewood.functions.numbers import NUMBER_PARSERS
from ratewood.functions.values import finite_or_null, quoted
from ratewood.schema import MOTOR_SPEC, RateSpec

log = logging.getLogger(__name__)


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingColumnError` listing any missing columns. Matching is case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"missing column: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types.

    Other columns are dropped. A value that cannot be cast fails the job.
    """
    require_columns(df, schema.names)
    fields_by_name = {field.name.lower(): field for field in reversed(df.schema.fields)}
    matched = [fields_by_name[field.name.lower()] for field in schema]
    if all(
        stored.dataType == field.dataType
        for stored, field in zip(matched, schema, strict=True)
    ):
        return df.selectExpr(*(quoted(stored.name) for stored in matched)).toDF(
            *schema.names
        )
    return df.select(*map(_cast_or_raise, matched, schema))


def _cast_or_raise(stored: StructField, declared: StructField) -> Column:
    name = quoted(stored.name)
    if stored.dataType == declared.dataType:
        return F.expr(f"{name} AS {quoted(declared.name)}")
    value = _cast_or_null(name, stored.dataType, declared.dataType)
    error_prefix = (
        f"column {declared.name} must be {declared.dataType.simpleString()} but holds "
    )
    cast_error = F.raise_error(
        F.concat(F.lit(error_prefix), F.col(name).cast("string"))
    )
    return F.when(F.col(name).isNotNull(), F.coalesce(value, cast_error)).alias(
        declared.name
    )


def _cast_or_null(name: str, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and target_type in NUMBER_PARSERS:
        return NUMBER_PARSERS[target_type](F.col(name))
    if isinstance(source_type, FractionalType) and isinstance(target_type, LongType):
        return F.expr(f"if({name} % 1 = 0, try_cast({name} AS BIGINT), NULL)")
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return F.expr(
            f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ'1970-01-01')"
        )
    return F.col(name).try_cast(target_type)


def with_rate(
    df: DataFrame, spec: RateSpec = MOTOR_SPEC, name: str = "claim_freq"
) -> DataFrame:
    """Add claims per unit of exposure, uncapped; null where exposure is zero or not finite."""
    return df.withColumn(name, F.try_divide(spec.claims, finite_or_null(spec.exposure)))


def has_exposure(spec: RateSpec = MOTOR_SPEC) -> Column:
    """Return a predicate for positive, finite exposure that pushes down to Parquet and JDBC."""
    return F.expr(f"{spec.exposure} > 0 AND {spec.exposure} <= 1.7976931348623157e308")


def is_usable(spec: RateSpec = MOTOR_SPEC) -> Column:
    """Return a predicate for rows with a valid training label and weight."""
    return F.expr(f"{spec.claims} >= 0") & has_exposure(spec)


def filter_usable_rows(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    return df.filter(is_usable(spec))


def prepare_training_rows(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Return the usable rows. If unweighted, replace claims with the rate and exposure with 1."""
    require_columns(df, [spec.claims, spec.exposure, *spec.features])
    df = filter_usable_rows(df, spec)
    if spec.weighted:
        return df
    return with_rate(df, spec, spec.claims).withColumn(spec.exposure, F.lit(1.0))


class ValidationResult(NamedTuple):
    rows: DataFrame
    n_usable: int
    n_unusable: int


def validate_rows(
    df: DataFrame, predicate: Column | None = None, *, strict: bool = False
) -> ValidationResult:
    """Filter out unusable rows and log their count; with ``strict``, raise if there are any."""
    predicate = is_usable() if predicate is None else predicate
    n_rows, n_usable = df.agg(F.count("*"), F.count_if(predicate)).first()
    message = f"{n_rows - n_usable} of {n_rows} rows are unusable"
    if strict and n_usable < n_rows:
        raise ValueError(message)
    log.log(logging.WARNING if n_usable < n_rows else logging.INFO, message)
    return ValidationResult(df.filter(predicate), n_usable, n_rows - n_usable)


def build_modelling_frame(
    df: DataFrame, features: Sequence[str], spec: RateSpec = MOTOR_SPEC
) -> DataFrame:
    """Select the key, the features, the rate as ``label`` and exposure as ``weight``."""
    weight = F.col(spec.exposure).alias("weight")
    return with_rate(df, spec, "label").select(spec.key, *features, "label", weight)
