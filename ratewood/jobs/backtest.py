"""Out-of-time model evaluation by replaying monthly retraining."""

import logging
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewood.analysis.portfolio import month_start
from ratewood.models.training import DEFAULT_FOREST, ForestSettings, TrainingSet
from ratewood.operators.cells import sum_columns
from ratewood.operators.history import (
    VERSION_ORDER,
    union_versions,
    filter_non_null_keys,
)
from ratewood.operators.prepare import filter_usable_rows, with_rate
from ratewood.operators.scores import r2
from ratewood.schema import MOTOR_SPEC, RateSpec
from ratewood.workspace import create_local_df, stage, staging

log = logging.getLogger(__name__)

_PREDICTIONS_DDL = (
    "idpol long, month_start date, n_train long, label double, prediction double"
)


class BacktestResult(NamedTuple):
    """Predictions for new policies and the exposure-weighted R-squared per month."""

    predictions: DataFrame
    r2_by_month: dict[date, float]


def backtest_monthly(
    policies: DataFrame,
    updates: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    spec: RateSpec = MOTOR_SPEC,
) -> BacktestResult:
    """Score each month's new policies with a model trained on the start-of-month portfolio.

    A policy absent from ``policies`` is new in the month of its first update, and is included if
    that version is usable. A separate encoder and forest are fitted per month to prevent leakage
    from later data. The history is shuffled once to build each version's validity interval.
    """
    spark, r2_by_month = policies.sparkSession, {}
    prediction_dfs = [create_local_df(spark, [], _PREDICTIONS_DDL)]
    with staging(spark) as stage_fn:
        intervals = stage_fn(
            _build_version_intervals(
                filter_non_null_keys(union_versions(policies, updates)), spec
            )
        )
        new_policies = intervals.filter("is_first AND since IS NOT NULL").select(
            "idpol", "since", "opening.*"
        )
        new_policies = stage(
            with_rate(filter_usable_rows(new_policies, spec), spec, "label")
        )
        for (month,) in sorted(new_policies.select("since").distinct().collect()):
            has_started = F.isnull("since") | (F.col("since") < month)
            not_expired = F.isnull("until") | (F.col("until") >= month)
            training_set = TrainingSet.of(
                intervals.filter(has_started & not_expired).select("closing.*"), spec
            )
            n_train = training_set.cells.agg(*sum_columns("n_rows")).first().n_rows
            test_df = new_policies.filter(F.col("since") == month)
            if n_train:
                test_df = training_set.fit(settings).pinned().predict(test_df, "zero")
            else:
                test_df = test_df.withColumn("prediction", F.lit(None).cast("double"))
            r2_by_month[month] = r2(test_df, weight=spec.exposure)
            log.info(
                "weighted R-squared on the new policies of %s: %s",
                month,
                r2_by_month[month],
            )
            prediction_dfs.append(
                test_df.select("idpol", "since", F.lit(n_train), "label", "prediction")
            )
    return BacktestResult(reduce(DataFrame.union, prediction_dfs), r2_by_month)


def _build_version_intervals(versions: DataFrame, spec: RateSpec) -> DataFrame:
    """Return the first (``opening``) and last (``closing``) version per policy and month.

    ``since`` is the month, or null for rows from the stored policy table. ``until`` is the next
    month in which the policy has a version, or null if there is none.
    """
    version = F.struct(spec.claims, spec.exposure, *spec.features)
    sort_key = F.struct(*VERSION_ORDER)
    monthly_df = versions.groupBy(
        "idpol", month_start("updated_at").alias("since")
    ).agg(
        F.min_by(version, sort_key).alias("opening"),
        F.max_by(version, sort_key).alias("closing"),
    )
    policy_window = Window.partitionBy("idpol").orderBy("since")
    return monthly_df.withColumns(
        {
            "until": F.lead("since").over(policy_window),
            "is_first": F.row_number().over(policy_window) == 1,
        }
    )
