"""Drift detection between quote requests and the models' training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.analysis.portfolio import month_start
from ratewood.functions.values import literal_array
from ratewood.models.encoder import Encoder
from ratewood.operators.cells import unpivot_levels, sum_columns
from ratewood.operators.joins import join_null_safe
from ratewood.operators.requests import deduplicate_requests
from ratewood.schema import CATEGORICAL_FEATURES
from ratewood.workspace import checkpoint, create_local_df

MIN_LEVEL_SHARE = 1e-4


def find_unseen_levels(
    requests: DataFrame, encoders: Mapping[str, Encoder]
) -> DataFrame:
    """Find requested levels unknown to each model, with request counts and first and last dates."""
    spark = requests.sparkSession
    requested_levels = (
        unpivot_levels(
            deduplicate_requests(requests, "received_at"), CATEGORICAL_FEATURES
        )
        .groupBy("feature", "level")
        .agg(
            F.count("*").alias("n_requests"),
            F.expr("date(min(received_at)) AS first_day"),
            F.expr("date(max(received_at)) AS last_day"),
        )
    )
    known_levels = create_local_df(
        spark, [], "model_name string, feature string, level string"
    )
    for name, encoder in encoders.items():
        known_levels = known_levels.union(
            encoder.level_table(spark).select(F.lit(name), "feature", "level")
        )
    model_name = F.explode(literal_array(encoders, "string"))
    per_model = requested_levels.select(model_name.alias("model_name"), "*")
    return join_null_safe(per_model, known_levels, known_levels.columns, "left_anti")


def _compute_level_shares(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``share`` for each level within its feature and ``group_cols``."""
    cells = df.groupBy(*group_cols, *CATEGORICAL_FEATURES).agg(
        F.count("*").alias("n_rows")
    )
    levels = unpivot_levels(cells, CATEGORICAL_FEATURES).groupBy(
        *group_cols, "feature", "level"
    )
    levels = checkpoint(levels.agg(*sum_columns("n_rows")))
    totals = levels.groupBy(*group_cols, "feature").agg(
        F.sum("n_rows").alias("n_total")
    )
    share = F.expr(f"greatest(n_rows / n_total, {MIN_LEVEL_SHARE}D)")
    return (
        levels.join(totals, [*group_cols, "feature"])
        .withColumn("share", share)
        .drop("n_total")
    )


def compute_request_drift(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each month's requests against the portfolio.

    A portfolio level contributes the same PSI term in every month from which it is missing. These
    terms are summed once per feature, and those of the levels present in a month are subtracted,
    which avoids a cross join of months and levels.
    """

    def psi_term(request_share: str) -> str:
        stored_share = f"coalesce(stored_share, {MIN_LEVEL_SHARE}D)"
        return (
            f"({request_share} - {stored_share}) * ln({request_share} / {stored_share})"
        )

    dated_requests = deduplicate_requests(
        requests.filter("requested_at IS NOT NULL"), "requested_at"
    )
    dated_requests = dated_requests.withColumn(
        "month_start", month_start("requested_at")
    )
    monthly_shares = _compute_level_shares(dated_requests, ["month_start"])
    stored_shares = (
        _compute_level_shares(policies, [])
        .selectExpr("feature", "level", "share AS stored_share")
        .withColumn("if_lacking", F.expr(psi_term(f"{MIN_LEVEL_SHARE}D")))
    )
    all_missing_psi = stored_shares.groupBy("feature").agg(
        F.sum("if_lacking").alias("all_lacking")
    )
    return (
        join_null_safe(monthly_shares, stored_shares, ["feature", "level"])
        .groupBy("month_start", "feature")
        .agg(
            F.sum("n_rows").alias("n_requests"),
            F.expr("count_if(stored_share IS NULL) AS n_new_levels"),
            F.expr(f"sum({psi_term('share')}) AS present"),
            *sum_columns("if_lacking"),
        )
        .join(all_missing_psi, "feature", "left")
        .selectExpr(
            "month_start",
            "feature",
            "n_requests",
            "n_new_levels",
            "present + greatest(all_lacking - if_lacking, 0) AS psi",
        )
    )
