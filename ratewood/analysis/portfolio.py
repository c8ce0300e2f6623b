"""Standard actuarial breakdowns of the portfolio's observed claim frequency.

Frequency is always total claims over total exposure, the exposure-weighted mean of the label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewood.functions.metrics import DECIMALS
from ratewood.operators.bands import assign_quantile_bands, unpivot_numeric_features
from ratewood.operators.cells import (
    VOLUME_COLUMNS,
    cell_totals,
    aggregate_by_level,
    sum_columns,
)
from ratewood.operators.history import (
    VERSION_ORDER,
    union_versions,
    filter_non_null_keys,
)
from ratewood.operators.prepare import is_usable, filter_usable_rows
from ratewood.schema import MOTOR_SPEC, NUMERIC_FEATURES, RateSpec
from ratewood.workspace import checkpoint

_FREQUENCY = "try_divide(claims, exposure) AS frequency"


def compute_cell_rates(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Compute each cell's volumes and frequency, the rate a fully grown tree would predict."""
    cells = cell_totals(filter_usable_rows(df, spec), spec)
    return cells.selectExpr(*spec.categorical, *VOLUME_COLUMNS, _FREQUENCY)


def compute_credibility_rates(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Shrink cell rates towards the portfolio frequency, more strongly for low-exposure cells.

    ``credibility`` is the Buhlmann-Straub weight of a cell's own experience for Poisson counts.
    It is 0 for all cells if the variance between them does not exceed sampling noise.
    """
    cells = checkpoint(compute_cell_rates(df, spec))
    mean = "try_divide(sum(claims), sum(exposure))"
    excess_variation = (
        f"sum(claims * frequency) - {mean} * (sum(claims) + count(*) - 1)"
    )
    scale = "sum(exposure) - try_divide(sum(exposure * exposure), sum(exposure))"
    variance = (
        f"if(count(*) > 1, greatest(try_divide({excess_variation}, {scale}), 0), 0)"
    )
    prior = cells.selectExpr(f"struct({mean} AS mean, {variance} AS variance)")
    weighted_variance = "exposure * prior.variance"
    return cells.withColumn("prior", prior.scalar()).selectExpr(
        *cells.columns,
        f"coalesce(try_divide({weighted_variance}, {weighted_variance} + prior.mean), 0) AS credibility",
        "credibility * frequency + (1 - credibility) * prior.mean AS credible_frequency",
    )


def _aggregate_levels_with_portfolio_totals(df: DataFrame, spec: RateSpec) -> DataFrame:
    """Aggregate volumes by level and add the totals of all usable rows as the struct ``whole``."""
    cells = cell_totals(filter_usable_rows(df, spec), spec)
    levels = checkpoint(aggregate_by_level(cells, spec.categorical))
    first_feature_levels = levels.filter(F.col("feature") == spec.categorical[0])
    return levels.withColumn(
        "whole",
        first_feature_levels.select(F.struct(*sum_columns(*VOLUME_COLUMNS))).scalar(),
    )


def compute_one_way_frequency(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Compute each level's frequency and its ``relativity`` to the portfolio frequency."""
    return _aggregate_levels_with_portfolio_totals(df, spec).selectExpr(
        "feature",
        "level",
        *VOLUME_COLUMNS,
        _FREQUENCY,
        "try_divide(claims / exposure, whole.claims / whole.exposure) AS relativity",
    )


def compute_split_gains(df: DataFrame, spec: RateSpec = MOTOR_SPEC) -> DataFrame:
    """Compute the reduction in weighted squared error from a one-vs-rest split on each level."""
    gain = "exposure / whole.exposure * exposure_out * pow(rate_in - rate_out, 2)"
    levels = _aggregate_levels_with_portfolio_totals(df, spec)
    # Subtracting a dominant level from the total would lose precision, so sum the other levels.
    is_dominant = "exposure > 0.75 * whole.exposure"
    non_dominant_exposure = (
        levels.filter(f"NOT {is_dominant}")
        .groupBy("feature")
        .agg(F.expr("sum(exposure) rest"))
    )
    return (
        levels.join(F.broadcast(non_dominant_exposure), "feature")
        .filter("n_rows < whole.n_rows")
        .selectExpr(
            "*",
            f"if({is_dominant}, rest, whole.exposure - exposure) AS exposure_out",
            "claims / exposure AS rate_in",
            "try_divide(whole.claims - claims, exposure_out) AS rate_out",
        )
        .selectExpr(
            "feature",
            "level",
            "rate_in",
            "rate_out",
            f"round({gain}, {DECIMALS}) AS gain",
        )
    )


def compute_frequency_by_band(
    df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    n_bands: int = 10,
    spec: RateSpec = MOTOR_SPEC,
) -> DataFrame:
    """Compute frequency by quantile band of each numeric feature; band 0 holds missing values."""
    volumes = filter_usable_rows(df, spec).selectExpr(
        *features, f"{spec.claims} AS claims", f"{spec.exposure} AS exposure"
    )
    values = unpivot_numeric_features(volumes, features, ["claims", "exposure"])
    return (
        assign_quantile_bands(values, n_bands, *sum_columns("claims", "exposure"))
        .groupBy("feature", "band")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *sum_columns(*VOLUME_COLUMNS),
        )
        .selectExpr("*", _FREQUENCY)
    )


def month_start(timestamp_col: str) -> Column:
    return F.expr(f"trunc(date({timestamp_col}), 'month')")


def compute_frequency_by_month(policies: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the portfolio frequency as of the end of each month that has updates.

    Versions are deduplicated to the latest per policy and month, then aggregated by validity
    interval. Only this small set of intervals is exploded into months.
    """
    versions = filter_non_null_keys(union_versions(policies, updates))
    latest_version = F.max_by(F.struct("claimnb", "exposure"), F.struct(*VERSION_ORDER))
    intervals = (
        versions.groupBy("idpol", month_start("updated_at").alias("since"))
        .agg(latest_version.alias("version"))
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy("idpol").orderBy("since"))
        )
        .select("since", "until", "version.*")
        .withColumn("usable", is_usable())
        .groupBy("since", "until")
        .agg(
            F.expr("count_if(usable) AS n_policies"),
            F.expr("sum(claimnb) FILTER (WHERE usable) AS claims"),
            F.expr("sum(exposure) FILTER (WHERE usable) AS exposure"),
        )
    )
    intervals = checkpoint(intervals)
    in_interval = (
        "(since IS NULL OR since <= month) AND (until IS NULL OR month < until)"
    )
    return (
        intervals.withColumn(
            "months", intervals.select(F.collect_set("since")).scalar()
        )
        .withColumn(
            "month_start", F.expr(f"explode(filter(months, month -> {in_interval}))")
        )
        .groupBy("month_start")
        .agg(*sum_columns("n_policies", "claims", "exposure"))
        .selectExpr("*", _FREQUENCY)
    )
