"""Numerically stable R-squared, ``1 - sum(w * (y - p)^2) / sum(w * (y - mean)^2)``.

The score is NaN for fewer than two rows. For a constant label it is 1 if the fit is perfect, else
0. Rows with a null prediction are excluded. Results differ from MLlib's weighted evaluator, which
applies a small-sample correction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.metrics import r2_aggregates, single_row_total_exprs
from ratewood.operators.cells import sum_columns
from ratewood.operators.joins import join_null_safe
from ratewood.workspace import create_local_df


def compute_r2_by_group(
    totals: DataFrame, by: Sequence[str], *, weighted: bool
) -> DataFrame:
    """Compute ``n_rows``, ``exposure`` and ``r2`` for a few groups, such as models and folds.

    One pass is enough unless a group's labels are so close that catastrophic cancellation occurs.
    In that case the sums are recomputed, centred on the means from the first pass.

    Args:
        totals: Output of `ratewood.operators.cells.compute_stable_totals` with a ``prediction``.
        weighted: Whether to weight by exposure.
    """

    def aggregate_scores(centred: DataFrame) -> tuple[DataFrame, bool]:
        aggregated = centred.groupBy(*by).agg(
            *sum_columns("n_rows", "exposure"), *r2_aggregates(weighted)
        )
        rows = aggregated.collect()
        return create_local_df(aggregated.sparkSession, rows, aggregated.schema), any(
            r.cancels for r in rows
        )

    scores, has_cancellation = aggregate_scores(totals.withColumn("centre", F.lit(0.0)))
    if has_cancellation:
        group_means = F.broadcast(scores.selectExpr(*by, "mean AS centre"))
        scores, _ = aggregate_scores(join_null_safe(totals, group_means, by))
    return scores.drop("mean", "cancels")


def r2_of_totals(totals: DataFrame, *, weighted: bool) -> float:
    """Compute the overall R-squared by running `compute_r2_by_group` on a single group."""
    overall = compute_r2_by_group(
        totals.withColumn("whole", F.lit(True)), ["whole"], weighted=weighted
    ).first()
    return overall.r2 if overall else float("nan")


def r2(
    rows: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    weight: str = "1",
) -> float:
    """Compute R-squared of unaggregated rows from label, prediction and weight SQL expressions."""
    totals = rows.selectExpr(
        *single_row_total_exprs(label, weight), f"{prediction} AS prediction"
    )
    return r2_of_totals(totals, weighted=True)
