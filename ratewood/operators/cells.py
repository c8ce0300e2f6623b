"""Aggregates per rating cell and per level, used as input by most jobs.

A *level* is one value of a categorical feature, including null. A *cell* is a combination of one
level from each feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.functions.metrics import label_total_aggregates, needs_recentering
from ratewood.operators.joins import look_up
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import checkpoint

VOLUME_COLUMNS = ("n_rows", "claims", "exposure")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0."""
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def cell_totals(
    df: DataFrame, spec: RateSpec = MOTOR_SPEC, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `label_total_aggregates` over valid rows, grouped by ``group_by`` and cell.

    Map-side aggregation reduces hot cells before the shuffle.
    """
    return df.groupBy(*group_by, *spec.categorical).agg(*label_total_aggregates(spec))


def compute_stable_totals(
    df: DataFrame,
    keys: Sequence[str],
    spec: RateSpec = MOTOR_SPEC,
    precomputed_df: DataFrame | None = None,
) -> DataFrame:
    """Materialise numerically stable `label_total_aggregates` of valid rows per key.

    Groups with nearly equal labels are recomputed around their mean to preserve their variance.

    Args:
        precomputed_df: The uncentred totals for these keys, if already materialised.
    """
    totals_df = precomputed_df or checkpoint(
        df.groupBy(*keys).agg(*label_total_aggregates(spec))
    )
    low_variance_df = totals_df.filter(needs_recentering()).selectExpr(
        *keys, "claims / exposure AS _mean"
    )
    if not low_variance_df.count():
        return totals_df
    grouped = look_up(df, low_variance_df, keys).groupBy(*keys)
    return checkpoint(grouped.agg(*label_total_aggregates(spec, "coalesce(_mean, 0D)")))


def unpivot_levels(cells_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``level``, one row per cell and feature."""
    id_columns = [name for name in cells_df.columns if name not in features]
    return cells_df.unpivot(id_columns, list(features), "feature", "level")


def aggregate_by_level(
    cells_df: DataFrame,
    features: Sequence[str],
    columns: Sequence[str] = VOLUME_COLUMNS,
) -> DataFrame:
    """Sum ``columns`` per feature and level."""
    return (
        unpivot_levels(cells_df, features)
        .groupBy("feature", "level")
        .agg(*sum_columns(*columns))
    )
